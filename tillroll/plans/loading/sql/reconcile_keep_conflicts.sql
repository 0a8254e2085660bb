WITH products AS $clean_products,
disputed AS (
    SELECT barcode
    FROM products
    GROUP BY barcode
    HAVING greatest(count(DISTINCT category_1), count(DISTINCT category_2), count(DISTINCT category_3),
                    count(DISTINCT category_4), count(DISTINCT manufacturer), count(DISTINCT brand)) > 1
)
SELECT max(line_no) AS line_no, category_1, category_2, category_3, category_4, manufacturer, brand, barcode,
       count(*) AS copies, true AS conflicted
FROM products SEMI JOIN disputed USING (barcode)
GROUP BY category_1, category_2, category_3, category_4, manufacturer, brand, barcode
UNION ALL
SELECT max(line_no), max(category_1), max(category_2), max(category_3), max(category_4), max(manufacturer),
       max(brand), barcode, count(*), false
FROM products ANTI JOIN disputed USING (barcode)
GROUP BY barcode, CASE WHEN barcode IS NULL THEN line_no END
