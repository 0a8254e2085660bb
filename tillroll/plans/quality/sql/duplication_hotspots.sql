WITH store_weeks AS (
    SELECT store_name, date_trunc('week', scan_date)::DATE AS scan_week, count(*) AS row_count,
           count(DISTINCT receipt_id) AS receipts, count(DISTINCT (receipt_id, barcode)) AS item_count,
           row_count - item_count AS surplus_rows
    FROM $clean_transactions
    WHERE receipt_id IS NOT NULL
    GROUP BY store_name, scan_week
)
SELECT *, surplus_rows / row_count AS surplus_share,
       sum(surplus_rows) OVER same_week / sum(row_count) OVER same_week AS week_surplus_share
FROM store_weeks
WINDOW same_week AS (PARTITION BY scan_week)
