-- Expects relations named transactions, users and products.
SELECT row_number() OVER (ORDER BY sum(final_sale) DESC NULLS LAST, brand)::INT AS place,
       brand, sum(final_sale)::DOUBLE AS total_sales, sum(final_sale) AS exact_sales
FROM transactions JOIN users ON user_id = id JOIN products USING (barcode)
WHERE epoch_us(scan_date) - epoch_us(created_date) >= 183 * 86400000000
  AND final_quantity > 0 AND brand IS NOT NULL
GROUP BY brand
