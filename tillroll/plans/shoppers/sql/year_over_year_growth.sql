WITH accounts AS (SELECT id, year(min(created_date)) AS signup_year FROM stored_users WHERE id IS NOT NULL GROUP BY id),
calendar AS (SELECT unnest(generate_series(min(signup_year), max(signup_year))) AS signup_year FROM accounts),
counts AS (
    SELECT signup_year, count(id) AS new_accounts, sum(count(id)) OVER (ORDER BY signup_year)::BIGINT AS total_accounts
    FROM calendar LEFT JOIN accounts USING (signup_year)
    GROUP BY signup_year
)
SELECT this.signup_year::INT AS signup_year, this.new_accounts, this.total_accounts,
       100 * (this.new_accounts - earlier.new_accounts) / nullif(earlier.new_accounts, 0) AS new_growth_percent,
       100 * this.new_accounts / earlier.total_accounts AS total_growth_percent
FROM counts this LEFT JOIN counts earlier ON earlier.signup_year = this.signup_year - 1
