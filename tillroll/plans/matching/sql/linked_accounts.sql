WITH RECURSIVE shared AS (
    SELECT receipt_id, user_id, min(user_id) OVER (PARTITION BY receipt_id) AS first_user
    FROM (SELECT DISTINCT receipt_id, user_id FROM stored_transactions)
    WHERE receipt_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY receipt_id) > 1
), links AS (
    SELECT user_id AS one, first_user AS other FROM shared UNION SELECT first_user, user_id FROM shared
), reached (origin, user_id) AS (
    SELECT first_user, first_user FROM shared
    UNION
    SELECT origin, other FROM reached JOIN links ON user_id = one WHERE other > origin
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, shared_receipts
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS shared_receipts FROM shared GROUP BY user_id) USING (user_id)
