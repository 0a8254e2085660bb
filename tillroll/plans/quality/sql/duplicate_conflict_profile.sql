WITH keyed_cells AS (
    SELECT table_name, column_no, column_name, cleaned,
           max(cleaned) FILTER (table_name || '.' || column_name
                                IN ('transactions.receipt_id', 'users.id', 'products.barcode')) OVER line AS entity,
           max(as_integer) OVER line AS barcode
    FROM $export_cells
    WINDOW line AS (PARTITION BY table_name, line_no)
), group_columns AS (
    SELECT table_name, entity, barcode, column_no, column_name, count(*) AS copies,
           count(DISTINCT cleaned) > 1 AS conflicts, count(DISTINCT coalesce(cleaned, '')) > 1 AS differs
    FROM keyed_cells
    WHERE entity IS NOT NULL
    GROUP BY ALL
), classed_groups AS (
    SELECT table_name, copies,
           CASE WHEN bool_or(conflicts) THEN 'conflicting' WHEN bool_or(differs) THEN 'mergeable' ELSE 'exact' END
           AS group_class,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (conflicts), '') AS conflicting_columns
    FROM group_columns
    WHERE copies > 1
    GROUP BY table_name, entity, barcode, copies
)
SELECT table_name, group_class, conflicting_columns, count(*) AS group_count, sum(copies)::BIGINT AS row_count
FROM classed_groups
GROUP BY ALL
