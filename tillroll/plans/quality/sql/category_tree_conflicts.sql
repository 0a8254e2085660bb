WITH links AS (
    SELECT unnest([2, 3, 4]) AS child_level, unnest([category_2, category_3, category_4]) AS child,
           unnest([category_1, category_2, category_3]) AS parent
    FROM stored_products
)
SELECT child_level, child, parent, count(*) AS product_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY child_level, child) AS row_share,
       row_number() OVER (PARTITION BY child_level, child ORDER BY count(*) DESC, parent) = 1 AS is_main
FROM links
WHERE child IS NOT NULL AND parent IS NOT NULL
GROUP BY child_level, child, parent
QUALIFY count(*) OVER (PARTITION BY child_level, child) > 1
