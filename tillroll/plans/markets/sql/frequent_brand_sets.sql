WITH contents AS (
    SELECT DISTINCT receipt_id, brand
    FROM stored_transactions JOIN stored_products USING (barcode)
    WHERE final_quantity > 0 AND receipt_id IS NOT NULL AND brand IS NOT NULL
), singles AS (
    SELECT receipt_id, brand, (SELECT count(DISTINCT receipt_id) FROM contents) AS n,
           count(*) OVER (PARTITION BY brand) AS baskets
    FROM contents
), pairs AS (
    SELECT receipt_id, [a.brand, b.brand] AS brands, a.n, a.baskets / a.n * b.baskets / a.n AS expected
    FROM singles a JOIN singles b USING (receipt_id)
    WHERE a.brand < b.brand
    QUALIFY count(*) OVER (PARTITION BY a.brand, b.brand) >= greatest(3, a.n / 5000)
), triples AS (
    SELECT receipt_id, a.brands || [b.brand] AS brands, a.n, a.expected * b.baskets / a.n AS expected
    FROM pairs a JOIN singles b USING (receipt_id)
    WHERE a.brands[2] < b.brand
    QUALIFY count(*) OVER (PARTITION BY a.brands, b.brand) >= greatest(3, a.n / 5000)
), quadruples AS (
    SELECT receipt_id, a.brands || [b.brand] AS brands, a.n, a.expected * b.baskets / a.n AS expected
    FROM triples a JOIN singles b USING (receipt_id)
    WHERE a.brands[3] < b.brand
    QUALIFY count(*) OVER (PARTITION BY a.brands, b.brand) >= greatest(3, a.n / 5000)
)
SELECT brands[1] AS brand_1, brands[2] AS brand_2, brands[3] AS brand_3, brands[4] AS brand_4,
       count(*) AS baskets, count(*) / n AS support, count(*) / n / max(expected) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY brands, n
