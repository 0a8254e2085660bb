WITH file_lines AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS line_no, file_name,
           translate(line_text, chr(13) || chr(10), '  ') AS line_text
    FROM transaction_csv_lines
), sound_rows AS MATERIALIZED (
    WITH transaction_csv_lines AS (FROM file_lines)
    SELECT * EXCLUDE (file_name, malformed) FROM $csv_scan WHERE NOT malformed
), rescued AS (
    WITH transaction_export AS (FROM sound_rows)
    SELECT line_no,
           max(recovered::VARCHAR) FILTER (column_name = 'purchase_date') AS purchased,
           max(recovered::VARCHAR) FILTER (column_name = 'scan_date') AS scanned
    FROM $recover_timestamps
    GROUP BY line_no
), transaction_export AS MATERIALIZED (
    SELECT sound_rows.* REPLACE (coalesce(purchased, purchase_date) AS purchase_date,
                                 coalesce(scanned, scan_date) AS scan_date)
    FROM sound_rows LEFT JOIN rescued USING (line_no)
)
SELECT * FROM $ingest_transactions
