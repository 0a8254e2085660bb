SELECT table_name, group_size, count(*) AS key_count, group_size * count(*) AS row_count
FROM (
    SELECT table_name, count(*) AS group_size
    FROM $export_cells
    WHERE table_name || '.' || column_name IN ('transactions.receipt_id', 'users.id', 'products.barcode')
      AND cleaned IS NOT NULL
    GROUP BY table_name, cleaned
)
GROUP BY table_name, group_size
