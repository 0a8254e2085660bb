WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users), products AS (FROM stored_products)
SELECT * FROM $headline_reports
