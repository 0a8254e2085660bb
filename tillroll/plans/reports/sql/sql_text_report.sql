SELECT state, count(*) AS line_count, count(DISTINCT receipt_id) AS receipts, count(DISTINCT user_id) AS buyers,
       sum(final_sale)::DOUBLE AS total_sales
FROM stored_transactions JOIN stored_products USING (barcode) LEFT JOIN stored_users ON user_id = id
WHERE final_quantity > 0 AND category_1 = 'Health & Wellness'
GROUP BY state
