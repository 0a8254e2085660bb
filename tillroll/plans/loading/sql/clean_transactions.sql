SELECT line_no,
       max(as_text) FILTER (column_name = 'receipt_id') AS receipt_id,
       max(as_time) FILTER (column_name = 'purchase_date') AS purchase_date,
       max(as_time) FILTER (column_name = 'scan_date') AS scan_date,
       max(as_text) FILTER (column_name = 'store_name') AS store_name,
       max(as_text) FILTER (column_name = 'user_id') AS user_id,
       max(as_integer) AS barcode,
       max(as_amount) FILTER (column_name = 'final_quantity') AS final_quantity,
       max(as_amount) FILTER (column_name = 'final_sale') AS final_sale,
       bool_and(NOT failed) FILTER (column_name = 'receipt_id' AND present IS NOT NULL) AS receipt_id_valid,
       bool_and(NOT failed) FILTER (column_name = 'user_id' AND present IS NOT NULL) AS user_id_valid
FROM $export_cells
WHERE table_name = 'transactions'
GROUP BY line_no
