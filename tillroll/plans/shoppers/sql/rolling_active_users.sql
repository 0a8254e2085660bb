WITH active AS (
    SELECT DISTINCT user_id, scan_date::DATE AS active_day
    FROM stored_transactions
    WHERE user_id IS NOT NULL AND scan_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(active_day), max(active_day), INTERVAL 1 DAY))::DATE AS scan_day FROM active
)
SELECT scan_day,
       count(DISTINCT user_id) FILTER (active_day = scan_day) AS users_1d,
       count(DISTINCT user_id) FILTER (active_day > scan_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON active_day BETWEEN scan_day - 29 AND scan_day
GROUP BY scan_day
