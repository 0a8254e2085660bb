WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users), products AS (FROM stored_products),
category_lines AS $dip_and_salsa_lines,
adult_scans AS (SELECT user_id, scan_date FROM $lines_with_ages WHERE age >= 18),
all_buyers AS (SELECT brand, sum(final_sale)::DOUBLE AS all_buyer_sales FROM category_lines GROUP BY brand)
SELECT row_number() OVER (ORDER BY sum(final_sale) DESC NULLS LAST, sum(final_quantity) DESC, brand)::INT AS place,
       brand, min(kind) AS sub_category, count(*) AS total_receipts,
       sum(final_sale)::DOUBLE AS total_sales,
       total_sales / nullif(count(receipt_id), 0) AS avg_sales_per_receipt,
       sum(final_quantity)::DOUBLE AS total_qty,
       total_sales / total_qty AS avg_sales_per_qty,
       count(user_id) AS total_users, count(DISTINCT user_id) AS distinct_users, all_buyer_sales
FROM category_lines SEMI JOIN adult_scans USING (user_id, scan_date) JOIN all_buyers USING (brand)
GROUP BY brand, all_buyer_sales
