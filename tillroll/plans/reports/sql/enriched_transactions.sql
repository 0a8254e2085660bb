WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users)
SELECT receipt_id, purchase_date, scan_date, store_name, user_id, t.barcode, final_quantity, final_sale,
       id IS NOT NULL AS user_known, p.barcode IS NOT NULL AS product_known, state, category_1, category_2, brand,
       (epoch_us(scan_date) - epoch_us(created_date)) / 86400e6 AS tenure_days,
       CASE WHEN scan_date >= birth_date THEN age END AS age_at_scan,
       generation
FROM $lines_with_ages t LEFT JOIN stored_products p ON t.barcode = p.barcode
