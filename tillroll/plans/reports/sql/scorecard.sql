-- Expects relations named transactions, users and products.
SELECT row_number() OVER (ORDER BY sum(final_sale) DESC NULLS LAST, sum(final_quantity) DESC, brand)::INT AS place,
       brand, min(kind) AS sub_category, count(*) AS total_receipts,
       sum(final_sale)::DOUBLE AS total_sales,
       total_sales / nullif(count(receipt_id), 0) AS avg_sales_per_receipt,
       sum(final_quantity)::DOUBLE AS total_qty,
       total_sales / total_qty AS avg_sales_per_qty,
       count(user_id) AS total_users,
       count(*) FILTER (barcode IN (SELECT barcode FROM transactions SEMI JOIN users ON user_id = id))
       AS users_in_table,
       count(DISTINCT user_id) AS distinct_users
FROM $dip_and_salsa_lines
GROUP BY brand
