SELECT receipt_id, barcode, count(*) AS copies, column_name,
       coalesce(min(as_text), min(as_time)::VARCHAR, min(as_amount)::VARCHAR) AS least_value,
       coalesce(max(as_text), max(as_time)::VARCHAR, max(as_amount)::VARCHAR) AS greatest_value
FROM $export_cells JOIN $clean_transactions USING (line_no)
WHERE table_name = 'transactions' AND receipt_id IS NOT NULL
GROUP BY receipt_id, barcode, column_name
HAVING count(DISTINCT cleaned) > 1
