WITH transactions AS (FROM stored_transactions), products AS (FROM stored_products)
SELECT kind AS sub_category,
       row_number() OVER (PARTITION BY kind
                          ORDER BY sum(final_sale) DESC NULLS LAST, sum(final_quantity) DESC, brand)::INT AS place,
       brand, sum(final_sale)::DOUBLE AS total_sales, sum(final_quantity)::DOUBLE AS total_qty,
       total_sales / total_qty AS avg_sales_per_qty
FROM $dip_and_salsa_lines
WHERE kind IS NOT NULL
GROUP BY kind, brand
QUALIFY place <= 2
