WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', scan_date)::DATE AS scan_month
    FROM stored_transactions
    WHERE user_id IS NOT NULL AND scan_date IS NOT NULL
), classed AS (
    SELECT *,
           scan_month = min(scan_month) OVER (PARTITION BY user_id) AS is_new,
           EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.scan_month = a.scan_month - INTERVAL 1 MONTH)
           AS is_retained,
           NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.scan_month = a.scan_month + INTERVAL 1 MONTH)
           AS will_lapse
    FROM active a
), calendar AS (
    SELECT unnest(generate_series(min(scan_month), max(scan_month), INTERVAL 1 MONTH))::DATE AS scan_month FROM active
), counts AS (
    SELECT scan_month, count(user_id) AS active_users, count(*) FILTER (is_new) AS new_users,
           count(*) FILTER (is_retained) AS retained_users,
           count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_users,
           count(*) FILTER (will_lapse) AS lapsing_users
    FROM calendar LEFT JOIN classed USING (scan_month)
    GROUP BY scan_month
)
SELECT this.* EXCLUDE (lapsing_users), coalesce(month_ago.lapsing_users, 0) AS lapsed_users,
       100 * (this.active_users - year_ago.active_users) / nullif(year_ago.active_users, 0) AS yearly_growth_percent
FROM counts this
LEFT JOIN counts month_ago ON month_ago.scan_month = this.scan_month - INTERVAL 1 MONTH
LEFT JOIN counts year_ago ON year_ago.scan_month = this.scan_month - INTERVAL 1 YEAR
