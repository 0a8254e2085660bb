WITH audit (table_name, rows_read, rows_kept, entities_reconciled) AS (
    SELECT 'products',
           (SELECT count(*) FROM product_export),
           (SELECT count(*) FROM $ingest_products),
           (SELECT count(barcode) FROM (SELECT barcode FROM $clean_products GROUP BY barcode HAVING count(*) > 1))
    UNION ALL
    SELECT 'transactions',
           (SELECT count(*) FROM transaction_export),
           (SELECT count(*) FROM $ingest_transactions),
           (SELECT count(DISTINCT receipt_id) FROM $flagged_transactions WHERE flagged)
    UNION ALL
    SELECT 'users',
           (SELECT count(*) FROM user_export),
           (SELECT count(*) FROM $ingest_users),
           (SELECT count(DISTINCT id) FROM (SELECT id FROM $clean_users GROUP BY id, created_date HAVING count(*) > 1))
)
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_removed, entities_reconciled FROM audit
