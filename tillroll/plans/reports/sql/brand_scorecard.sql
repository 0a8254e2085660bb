WITH transactions AS $ingest_transactions, users AS $ingest_users, products AS $ingest_products
SELECT * FROM $scorecard
