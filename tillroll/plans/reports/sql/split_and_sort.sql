WITH transactions AS (FROM stored_transactions), products AS (FROM stored_products),
brands AS (SELECT brand, min(kind) AS sub_category, sum(final_sale) AS sales FROM $dip_and_salsa_lines GROUP BY brand)
SELECT sub_category, row_number() OVER (ORDER BY sales ASC NULLS LAST, brand)::INT AS place, brand,
       sales::DOUBLE AS total_sales
FROM brands
WHERE sub_category = 'Dips'
UNION ALL
SELECT sub_category, row_number() OVER (ORDER BY sales DESC NULLS LAST, brand)::INT, brand, sales::DOUBLE
FROM brands
WHERE sub_category = 'Salsa'
