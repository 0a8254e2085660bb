WITH tested AS (
    SELECT receipt_id, final_sale,
           [true,
            EXISTS (FROM stored_users WHERE id = user_id),
            EXISTS (FROM stored_users WHERE id = user_id AND created_date <= scan_date - INTERVAL 183 DAY),
            EXISTS (FROM stored_products p WHERE p.barcode = t.barcode),
            EXISTS (FROM stored_products p WHERE p.barcode = t.barcode AND brand IS NOT NULL),
            coalesce(final_quantity > 0, false)] AS passes
    FROM stored_transactions t
), stages (stage_no, stage) AS (
    VALUES (1, 'all'), (2, 'known_user'), (3, 'established'), (4, 'known_product'), (5, 'branded'),
           (6, 'positive_quantity')
)
SELECT stage_no, stage, count(passes) AS line_count, count(DISTINCT receipt_id) AS receipts,
       coalesce(sum(final_sale), 0)::DOUBLE AS total_sales,
       100 * total_sales / (SELECT nullif(sum(final_sale), 0)::DOUBLE FROM stored_transactions) AS percent_of_sales
FROM stages LEFT JOIN tested ON NOT list_contains(passes[1:stage_no], false)
GROUP BY stage_no, stage
