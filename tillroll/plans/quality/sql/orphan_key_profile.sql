WITH keyed AS (
    SELECT 'users' AS dimension, user_id AS key, final_sale, EXISTS (FROM stored_users WHERE id = user_id) AS listed
    FROM stored_transactions
    UNION ALL
    SELECT 'products', barcode::VARCHAR, final_sale, EXISTS (FROM stored_products p WHERE p.barcode = t.barcode)
    FROM stored_transactions t
)
SELECT dimension, count(listed) AS line_count, count(listed) - count(key) AS null_key_lines,
       count(key) FILTER (NOT listed) AS orphan_lines, count(key) FILTER (listed) AS matched_lines,
       count(DISTINCT key) AS distinct_keys, count(DISTINCT key) FILTER (NOT listed) AS orphan_keys,
       (sum(final_sale) FILTER (key IS NOT NULL AND NOT listed))::DOUBLE AS orphan_sales
FROM (VALUES ('users'), ('products')) dimensions (dimension) LEFT JOIN keyed USING (dimension)
GROUP BY dimension
