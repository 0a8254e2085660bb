SELECT date_trunc('hour', scan_date) AS scan_hour, count(*) AS row_count,
       count(*) FILTER (trimmed = 'zero') AS word_zero_rows,
       count(*) - count(final_sale) AS no_sale_rows,
       count(*) - count(barcode) AS no_barcode_rows,
       count(*) - count(id) AS unknown_user_rows
FROM $clean_transactions
JOIN (SELECT line_no, trimmed FROM $export_cells WHERE column_name = 'final_quantity') USING (line_no)
LEFT JOIN (SELECT DISTINCT id FROM stored_users) ON user_id = id
GROUP BY scan_hour
