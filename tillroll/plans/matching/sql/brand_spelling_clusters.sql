WITH RECURSIVE brands AS (
    SELECT brand, count(*) AS product_rows, upper(regexp_replace(brand, '[^[:alnum:]]', '', 'g')) AS form
    FROM stored_products
    WHERE brand IS NOT NULL
    GROUP BY brand
), links AS (
    SELECT a.brand AS one, b.brand AS other
    FROM brands a JOIN brands b
      ON (a.form = b.form AND a.form <> '')
      OR (least(length(a.form), length(b.form)) >= 6 AND levenshtein(a.form, b.form) = 1)
), reached (brand, member) AS (
    SELECT brand, brand FROM brands
    UNION
    SELECT brand, other FROM reached JOIN links ON member = one
)
SELECT b.brand, b.product_rows, first(m.brand ORDER BY m.product_rows DESC, m.brand) AS canonical_brand,
       count(*) AS cluster_size
FROM brands b JOIN reached r ON r.brand = b.brand JOIN brands m ON m.brand = r.member
GROUP BY b.brand, b.product_rows
