-- Compares every unknown id with every known one. An edit leaves one of the two ends of an id as it is.
WITH known AS (
    SELECT DISTINCT id, translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
    FROM stored_users
), orphans AS (
    SELECT user_id, count(*) AS line_count,
           translate(user_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
    FROM stored_transactions ANTI JOIN known ON user_id = id
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), cuts AS (
    SELECT user_id, id, a, b, unnest(range(length(a) + 1)) AS cut
    FROM orphans JOIN known
      ON abs(length(a) - length(b)) <= 1 AND (length(a) < 7 OR left(a, 3) = left(b, 3) OR right(a, 3) = right(b, 3))
), candidates AS (
    SELECT DISTINCT user_id, id
    FROM cuts
    WHERE left(a, cut) = left(b, cut)
      AND (substr(a, cut + 2) IN (substr(b, cut + 1), substr(b, cut + 2)) OR substr(a, cut + 1) = substr(b, cut + 2))
)
SELECT user_id, line_count, count(id) AS candidate_count, CASE WHEN count(id) = 1 THEN min(id) END AS repaired_id
FROM orphans LEFT JOIN candidates USING (user_id)
GROUP BY user_id, line_count
