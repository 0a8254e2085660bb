WITH versions AS (
    SELECT * EXCLUDE (outcome), true AS is_current FROM $merge_transactions
    UNION ALL
    SELECT *, false FROM stored_transactions
)
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, brand,
       count(*) FILTER (is_current) AS line_count,
       (sum(coalesce(final_sale, 0)) FILTER (is_current))::DOUBLE AS total_sales,
       (sum(coalesce(final_sale, 0)) FILTER (NOT is_current))::DOUBLE AS previous_sales
FROM versions JOIN stored_products USING (barcode)
WHERE final_quantity > 0 AND brand IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY purchase_month, brand
HAVING line_count > 0
