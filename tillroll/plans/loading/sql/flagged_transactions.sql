-- Cleaned transactions, with whether each is a duplicate and whether its receipt has one.
SELECT *, bool_or(flagged) OVER (PARTITION BY receipt_id) AS reconciled
FROM (
    SELECT * EXCLUDE (receipt_id_valid, user_id_valid),
           receipt_id IS NOT NULL
           AND count(*) OVER (PARTITION BY receipt_id, purchase_date, scan_date, store_name, user_id) > 1 AS flagged
    FROM $clean_transactions
)
