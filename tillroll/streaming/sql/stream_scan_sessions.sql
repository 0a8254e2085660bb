WITH scans AS (
    SELECT *, scan_date > lag(scan_date) OVER (PARTITION BY user_id ORDER BY scan_date) + INTERVAL 30 MINUTE AS paused
    FROM stored_transactions
    WHERE user_id IS NOT NULL AND scan_date IS NOT NULL
)
SELECT user_id, min(scan_date) AS first_scan, max(scan_date) AS last_scan, count(*) AS line_count,
       count(DISTINCT receipt_id) AS receipts, sum(final_sale)::DOUBLE AS total_sales
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY scan_date) AS pauses FROM scans)
GROUP BY user_id, pauses
