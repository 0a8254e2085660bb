WITH accounts AS (
    SELECT id, count(*) AS user_rows, min(created_date) AS opened, min(birth_date) AS born,
           born + INTERVAL 13 YEAR AS anniversary,
           anniversary + to_days((day(born) - day(anniversary))::INT) AS birthday
    FROM stored_users
    GROUP BY id
), scans AS (
    SELECT user_id, count(*) AS line_count, min(scan_date) AS first_scan, sum(final_sale) AS sales
    FROM stored_transactions
    GROUP BY user_id
)
SELECT coalesce(id, scans.user_id) AS user_id,
       coalesce(id IS NOT NULL AND (opened < birthday OR first_scan < birthday), false) AS purged,
       if(purged, 0, coalesce(user_rows, 0)) AS user_rows_kept, if(purged, user_rows, 0) AS user_rows_removed,
       if(purged, 0, coalesce(line_count, 0)) AS lines_kept, if(purged, coalesce(line_count, 0), 0) AS lines_removed,
       if(purged, coalesce(sales, 0), 0)::DOUBLE AS sales_removed
FROM accounts FULL JOIN scans ON id IS NOT DISTINCT FROM scans.user_id
