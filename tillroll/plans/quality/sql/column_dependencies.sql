WITH layouts(table_name, names) AS (
    VALUES ('transactions', ['receipt_id', 'purchase_date', 'scan_date', 'store_name', 'user_id', 'barcode',
                             'final_quantity', 'final_sale']),
           ('users', ['id', 'created_date', 'birth_date', 'state', 'language', 'gender']),
           ('products', ['category_1', 'category_2', 'category_3', 'category_4', 'manufacturer', 'brand', 'barcode'])
), table_rows(table_name, cells) AS (
    SELECT 'transactions', [receipt_id, purchase_date::VARCHAR, scan_date::VARCHAR, store_name, user_id,
                            barcode::VARCHAR, final_quantity::VARCHAR, final_sale::VARCHAR]
    FROM stored_transactions
    UNION ALL
    SELECT 'users', [id, created_date::VARCHAR, birth_date::VARCHAR, state, language, gender] FROM stored_users
    UNION ALL
    SELECT 'products', [category_1, category_2, category_3, category_4, manufacturer, brand, barcode::VARCHAR]
    FROM stored_products
), questions AS (
    SELECT table_name, a, b, d, concat_ws(',', names[a], names[nullif(b, a)]) AS determinant, names[d] AS dependent
    FROM layouts, range(1, 9) firsts(a), range(1, 9) seconds(b), range(1, 9) dependents(d)
    WHERE a <= b AND d NOT IN (a, b) AND greatest(b, d) <= len(names)
), value_counts AS (
    SELECT table_name, a, b, d, cells[a] AS first_value, cells[b] AS second_value, cells[d] AS value, count(*) AS n
    FROM table_rows JOIN questions USING (table_name)
    WHERE cells[a] IS NOT NULL AND cells[b] IS NOT NULL AND cells[d] IS NOT NULL
    GROUP BY ALL
), group_counts AS (
    SELECT table_name, a, b, d, sum(n) AS size, max(n) AS commonest
    FROM value_counts
    GROUP BY table_name, a, b, d, first_value, second_value
)
SELECT table_name, determinant, dependent,
       coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS group_count,
       count(*) FILTER (commonest < size) AS conflicting_groups,
       coalesce(sum(size - commonest), 0)::BIGINT AS violating_rows,
       1 - violating_rows / nullif(row_count, 0) AS strength
FROM questions LEFT JOIN group_counts USING (table_name, a, b, d)
GROUP BY table_name, determinant, dependent
