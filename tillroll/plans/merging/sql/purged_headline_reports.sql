WITH erased AS MATERIALIZED (SELECT user_id FROM $purge_underage_accounts WHERE purged),
     transactions AS MATERIALIZED (FROM stored_transactions ANTI JOIN erased USING (user_id)),
     users AS MATERIALIZED (FROM stored_users ANTI JOIN erased ON id = user_id),
     products AS (FROM stored_products)
SELECT * FROM $headline_reports
