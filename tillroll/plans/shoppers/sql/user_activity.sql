SELECT id AS user_id, created_date, count(t.user_id) AS line_count, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT store_name) AS stores, sum(final_sale)::DOUBLE AS total_spend,
       min(scan_date) AS first_scan, max(scan_date) AS last_scan,
       (epoch_us(first_scan) - epoch_us(created_date)) / 86400e6 AS days_to_first_scan
FROM (SELECT id, min(created_date) AS created_date FROM stored_users WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN stored_transactions t ON t.user_id = id
GROUP BY id, created_date
