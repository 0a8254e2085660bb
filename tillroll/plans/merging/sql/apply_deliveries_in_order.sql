WITH first_history AS MATERIALIZED (SELECT * EXCLUDE (outcome) FROM $merge_transactions),
     accounts AS MATERIALIZED (SELECT * EXCLUDE (outcome, changed_columns) FROM $upsert_users),
     merged_catalog AS MATERIALIZED (SELECT * EXCLUDE (outcome) FROM $upsert_products),
     second_history AS MATERIALIZED (
         WITH stored_transactions AS (FROM first_history), transaction_export AS (FROM $csv_scan WHERE NOT malformed)
         SELECT * EXCLUDE (outcome) FROM $merge_transactions
     )
SELECT 0 AS delivery_no, * FROM (
    WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users), products AS (FROM stored_products)
    FROM $sales_in_state
)
UNION ALL
SELECT 1, * FROM (
    WITH transactions AS (FROM first_history), users AS (FROM accounts), products AS (FROM merged_catalog)
    FROM $sales_in_state
)
UNION ALL
SELECT 2, * FROM (
    WITH transactions AS (FROM second_history), users AS (FROM accounts), products AS (FROM merged_catalog)
    FROM $sales_in_state
)
