WITH main_brands AS (
    SELECT user_id, category_2, date_trunc('month', purchase_date) AS purchase_month, brand
    FROM stored_transactions JOIN stored_products USING (barcode)
    WHERE final_quantity > 0 AND user_id IS NOT NULL AND purchase_date IS NOT NULL
      AND category_2 IS NOT NULL AND brand IS NOT NULL
    GROUP BY user_id, category_2, purchase_month, brand
    QUALIFY row_number() OVER (PARTITION BY user_id, category_2, purchase_month
                               ORDER BY sum(final_quantity) DESC, brand) = 1
), steps AS (
    SELECT user_id, category_2, brand AS from_brand,
           lead(brand) OVER (PARTITION BY user_id, category_2 ORDER BY purchase_month) AS to_brand
    FROM main_brands
)
SELECT category_2, from_brand, to_brand, count(*) AS transitions, count(DISTINCT user_id) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY category_2, from_brand) AS transition_share
FROM steps
WHERE to_brand IS NOT NULL
GROUP BY category_2, from_brand, to_brand
