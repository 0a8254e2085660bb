WITH purchases AS (
    SELECT category_2, brand, user_id, sum(final_sale) AS sales, sum(final_quantity) AS units,
           count(DISTINCT purchase_date::DATE) AS shopping_days
    FROM stored_transactions JOIN stored_products USING (barcode)
    WHERE final_quantity > 0 AND final_sale > 0 AND category_2 IS NOT NULL AND brand IS NOT NULL
    GROUP BY category_2, brand, user_id
), markets AS (
    SELECT category_2, sum(sales)::DOUBLE / sum(units)::DOUBLE AS market_price FROM purchases GROUP BY category_2
)
SELECT category_2, brand, sum(sales)::DOUBLE / sum(units)::DOUBLE AS sales_per_unit,
       sales_per_unit / market_price AS price_index, count(user_id) AS buyers,
       count(user_id) FILTER (shopping_days > 1) AS repeat_buyers, repeat_buyers / nullif(buyers, 0) AS repeat_rate
FROM purchases JOIN markets USING (category_2)
GROUP BY category_2, brand, market_price
