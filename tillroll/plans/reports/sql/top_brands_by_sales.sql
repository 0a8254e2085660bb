WITH transactions AS $ingest_transactions, users AS $ingest_users, products AS $ingest_products
SELECT place, brand, total_sales FROM $ranked_brand_sales WHERE place <= 5
