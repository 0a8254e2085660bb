WITH declared (table_name, column_name, check_type) AS (
    SELECT 'transactions',
           unnest(['receipt_id', 'purchase_date', 'scan_date', 'store_name', 'user_id', 'barcode',
                   'final_quantity', 'final_sale']),
           unnest(['string', 'datetime', 'datetime', 'string', 'string', 'integer', 'float', 'float'])
    UNION ALL
    SELECT 'users',
           unnest(['id', 'created_date', 'birth_date', 'state', 'language', 'gender']),
           unnest(['string', 'datetime', 'datetime', 'string', 'string', 'string'])
    UNION ALL
    SELECT 'products',
           unnest(['category_1', 'category_2', 'category_3', 'category_4', 'manufacturer', 'brand', 'barcode']),
           unnest(['string', 'string', 'string', 'string', 'string', 'string', 'integer'])
)
SELECT table_name, column_name, check_type,
       count(line_no) AS row_count,
       count(line_no) FILTER (present IS NULL) AS missing_count,
       count(line_no) FILTER (failed) AS failed_count,
       min(line_no) FILTER (failed) AS first_failed_line_no,
       failed_count = 0 AS passed
FROM declared LEFT JOIN $export_cells USING (table_name, column_name, check_type)
GROUP BY table_name, column_name, check_type
