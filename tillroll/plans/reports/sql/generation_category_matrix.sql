WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users)
SELECT category_1, sum(final_sale)::DOUBLE AS total_sales,
       100 * sum(if(generation_order = 0, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS greatest,
       100 * sum(if(generation_order = 1, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS silent,
       100 * sum(if(generation_order = 2, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS boomers,
       100 * sum(if(generation_order = 3, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS gen_x,
       100 * sum(if(generation_order = 4, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS millennials,
       100 * sum(if(generation_order = 5, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS gen_z,
       100 * sum(if(generation_order = 6, final_sale, 0))::DOUBLE / nullif(total_sales, 0) AS gen_alpha
FROM $lines_with_ages JOIN stored_products USING (barcode)
WHERE category_1 IS NOT NULL AND final_sale IS NOT NULL AND year(birth_date) > 1907 AND age >= 18
GROUP BY category_1
