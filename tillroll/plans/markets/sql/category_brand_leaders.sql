WITH brands AS (
    SELECT category_2, brand, sum(final_sale) AS sales, count(DISTINCT user_id) AS buyers,
           sum(final_sale)::DOUBLE / nullif(sum(sum(final_sale)) OVER (PARTITION BY category_2), 0)::DOUBLE
           AS sales_share
    FROM stored_transactions JOIN stored_products USING (barcode)
    WHERE final_quantity > 0 AND category_2 IS NOT NULL AND brand IS NOT NULL AND final_sale IS NOT NULL
    GROUP BY category_2, brand
)
SELECT category_2, row_number() OVER (PARTITION BY category_2 ORDER BY sales DESC, brand)::INT AS place, brand,
       sales::DOUBLE AS total_sales, buyers, sales_share,
       sum(sales_share * sales_share) OVER (PARTITION BY category_2) AS concentration
FROM brands
QUALIFY place <= 3
