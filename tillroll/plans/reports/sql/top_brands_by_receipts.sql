WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users)
SELECT row_number() OVER (ORDER BY count(DISTINCT receipt_id) DESC, brand)::INT AS place, brand,
       count(DISTINCT receipt_id) AS receipts
FROM $lines_with_ages JOIN stored_products USING (barcode)
WHERE brand IS NOT NULL AND age >= 21
GROUP BY brand
QUALIFY place <= 5 AND receipts > 0
