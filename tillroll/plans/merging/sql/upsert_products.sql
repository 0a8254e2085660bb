WITH delivered AS (FROM $ingest_products WHERE barcode IS NOT NULL),
combined AS (
    SELECT max(category_1) AS category_1, max(category_2) AS category_2, max(category_3) AS category_3,
           max(category_4) AS category_4, max(manufacturer) AS manufacturer, max(brand) AS brand, barcode,
           CASE WHEN count(*) = 1 THEN 'inserted'
                WHEN greatest(count(DISTINCT category_1), count(DISTINCT category_2), count(DISTINCT category_3),
                              count(DISTINCT category_4), count(DISTINCT manufacturer), count(DISTINCT brand)) > 1
                THEN 'replaced'
                ELSE 'merged' END AS outcome
    FROM (FROM delivered UNION ALL FROM stored_products SEMI JOIN delivered USING (barcode))
    GROUP BY barcode
)
SELECT * FROM combined WHERE outcome <> 'replaced'
UNION ALL
SELECT delivered.*, outcome FROM delivered JOIN combined USING (barcode) WHERE outcome = 'replaced'
UNION ALL
SELECT *, 'kept' FROM stored_products ANTI JOIN delivered USING (barcode)
