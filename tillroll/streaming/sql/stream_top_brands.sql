SELECT date_trunc('month', scan_date)::DATE AS scan_month,
       row_number() OVER (PARTITION BY scan_month ORDER BY sum(final_sale) DESC NULLS LAST, brand)::INT AS place,
       brand, sum(final_sale)::DOUBLE AS total_sales
FROM stored_transactions JOIN stored_users ON user_id = id JOIN stored_products USING (barcode)
WHERE created_date <= scan_date - INTERVAL 183 DAY AND final_quantity > 0 AND brand IS NOT NULL
GROUP BY scan_month, brand
QUALIFY place <= 5
