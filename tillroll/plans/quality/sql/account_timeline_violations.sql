WITH transactions AS (FROM stored_transactions),
users AS (SELECT id, min(created_date) AS created_date, min(birth_date) AS birth_date FROM stored_users GROUP BY id)
SELECT user_id, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT receipt_id) FILTER (scan_date < created_date) AS before_signup,
       count(DISTINCT receipt_id) FILTER (scan_date < purchase_date) AS before_purchase,
       count(DISTINCT receipt_id) FILTER (age < 13) AS under_13,
       count(DISTINCT receipt_id) FILTER (age < 18) AS under_18
FROM $lines_with_ages
WHERE id IS NOT NULL
GROUP BY user_id
HAVING before_signup + before_purchase + under_13 + under_18 > 0
