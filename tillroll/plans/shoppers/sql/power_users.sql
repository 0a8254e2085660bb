WITH scanners AS (
    SELECT user_id, count(DISTINCT receipt_id) AS receipts, sum(final_sale)::DOUBLE AS total_spend,
           max(scan_date) AS last_scan
    FROM stored_transactions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), ladder AS (
    SELECT list(receipts ORDER BY receipts) AS counts, 9 * (count(*) - 1) AS tenths FROM scanners
)
SELECT *,
       (SELECT (counts[tenths // 10 + 1] * (10 - tenths % 10) + counts[(tenths + 9) // 10 + 1] * (tenths % 10)) / 10
        FROM ladder) AS threshold
FROM scanners
WHERE receipts >= threshold
