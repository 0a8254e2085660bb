WITH stored_cells AS (
    SELECT 'transactions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_transactions)
    UNPIVOT INCLUDE NULLS (cleaned FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_users)
    UNPIVOT INCLUDE NULLS (cleaned FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_products)
    UNPIVOT INCLUDE NULLS (cleaned FOR column_name IN (COLUMNS(*)))
), sided_cells AS MATERIALIZED (
    SELECT table_name, column_name, cleaned, true AS is_new FROM $export_cells
    UNION ALL
    SELECT table_name, column_name, cleaned, false FROM stored_cells
), nulls AS (
    SELECT table_name, column_name,
           avg((cleaned IS NULL)::INT) FILTER (is_new) - avg((cleaned IS NULL)::INT) FILTER (NOT is_new) AS change
    FROM sided_cells GROUP BY ALL
), shares AS (
    SELECT table_name, column_name, cleaned,
           count_if(is_new) / nullif(sum(count_if(is_new)) OVER whole, 0) AS new_share,
           count_if(NOT is_new) / nullif(sum(count_if(NOT is_new)) OVER whole, 0) AS old_share
    FROM sided_cells WHERE cleaned IS NOT NULL
    GROUP BY table_name, column_name, cleaned
    WINDOW whole AS (PARTITION BY table_name, column_name)
), running AS (
    SELECT *, sum(new_share - old_share) OVER (
        PARTITION BY table_name, column_name
        ORDER BY TRY_CAST(cleaned AS DECIMAL(18, 4)), TRY_CAST(cleaned AS TIMESTAMP)
    ) AS lead
    FROM shares
), measures AS (
    SELECT table_name, column_name, sum(CASE WHEN old_share > 0 THEN 0 * new_share ELSE new_share END) AS unseen_share,
           CASE WHEN column_name LIKE '%date' OR column_name LIKE 'final%' THEN max(abs(lead))
                ELSE sum(abs(new_share - old_share)) / 2 END AS distance
    FROM running GROUP BY table_name, column_name
)
SELECT table_name, column_name, change AS null_share_change, unseen_share, distance
FROM $null_profile LEFT JOIN nulls USING (table_name, column_name) LEFT JOIN measures USING (table_name, column_name)
