WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT id, date_trunc('month', min(created_date))::DATE AS cohort_month
          FROM stored_users WHERE id IS NOT NULL GROUP BY id)
)
SELECT cohort_month, date_diff('month', cohort_month, scan_date::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT id) AS active_accounts, active_accounts / cohort_size AS retention,
       sum(final_sale)::DOUBLE AS total_sales
FROM members JOIN stored_transactions ON user_id = id
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
