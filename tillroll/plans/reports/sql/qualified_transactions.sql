SELECT receipt_id, scan_date, user_id, barcode, final_quantity, final_sale, brand,
       (epoch_us(scan_date) - epoch_us(created_date)) / 86400e6 AS tenure_days, count(*) AS times_counted
FROM (SELECT *, row_number() OVER () AS line FROM stored_transactions)
JOIN stored_users ON user_id = id
JOIN stored_products USING (barcode)
WHERE created_date <= scan_date - INTERVAL 183 DAY AND final_quantity > 0 AND brand IS NOT NULL
GROUP BY line, receipt_id, scan_date, user_id, barcode, final_quantity, final_sale, brand, created_date
