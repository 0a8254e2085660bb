WITH transactions AS MATERIALIZED (SELECT * EXCLUDE (outcome) FROM $merge_transactions),
     users AS MATERIALIZED (SELECT * EXCLUDE (outcome, changed_columns) FROM $upsert_users),
     products AS MATERIALIZED (SELECT * EXCLUDE (outcome) FROM $upsert_products)
SELECT * FROM $headline_reports
