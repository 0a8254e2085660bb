SELECT * FROM $export_report_files
