-- Expects relations named transactions and products.
SELECT *,
       CASE WHEN category_3 IN ('Salsa', 'Guacamole') THEN 'Salsa'
            WHEN category_3 IN ('Hummus', 'Ranch Dip', 'Dip Mixes', 'Other Dips', 'French Onion Dip', 'Cheese Dip',
                                'Bean Dip', 'Dessert Dips') THEN 'Dips' END AS kind
FROM transactions JOIN products USING (barcode)
WHERE category_2 = 'Dips & Salsa' AND final_quantity > 0 AND brand IS NOT NULL
