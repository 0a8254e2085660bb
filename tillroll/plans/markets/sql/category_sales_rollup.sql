WITH nodes AS (
    SELECT path[1:depth] AS node, count(*) AS line_count, count(DISTINCT receipt_id) AS receipts,
           count(DISTINCT user_id) AS buyers, coalesce(sum(final_sale), 0)::DOUBLE AS total_sales
    FROM (
        SELECT *, [category_1, category_2, category_3] AS path, unnest([0, 1, 2, 3]) AS depth
        FROM stored_transactions JOIN stored_products USING (barcode)
        WHERE final_quantity > 0
    )
    GROUP BY node
)
SELECT len(n.node)::INT AS depth, n.node[1] AS category_1, n.node[2] AS category_2, n.node[3] AS category_3,
       n.line_count, n.receipts, n.buyers, n.total_sales, n.total_sales / nullif(p.total_sales, 0) AS parent_share
FROM nodes n LEFT JOIN nodes p ON len(p.node) = len(n.node) - 1 AND p.node IS NOT DISTINCT FROM n.node[1:len(p.node)]
