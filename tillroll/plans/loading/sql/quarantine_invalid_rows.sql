SELECT *
FROM transaction_export
JOIN (
    SELECT line_no, string_agg(column_name, ',' ORDER BY column_no) AS failed_columns
    FROM $export_cells
    WHERE table_name = 'transactions' AND failed
    GROUP BY line_no
) USING (line_no)
