SELECT line_no, receipt_id,
       CASE WHEN receipt_id IS NULL THEN 1 ELSE count(*) OVER same_scan END AS group_size,
       CASE WHEN receipt_id IS NULL THEN line_no ELSE min(line_no) OVER same_scan END AS first_line_no,
       receipt_id IS NOT NULL AND count(*) OVER same_scan > 1 AS is_duplicate
FROM $clean_transactions
WINDOW same_scan AS (PARTITION BY receipt_id, purchase_date, scan_date, store_name, user_id)
