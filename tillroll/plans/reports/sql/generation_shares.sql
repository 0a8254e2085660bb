-- Expects relations named transactions, users and products.
SELECT category_1 AS major_category, count(*) AS count_users, generation, generation_order,
       sum(final_sale)::DOUBLE AS total_sales,
       100 * sum(final_sale)::DOUBLE / nullif(sum(sum(final_sale)) OVER (), 0)::DOUBLE AS percent_total_sale
FROM $lines_with_ages JOIN products USING (barcode)
WHERE category_1 = 'Health & Wellness' AND year(birth_date) > 1907 AND age >= 18
GROUP BY category_1, generation, generation_order
