WITH gaps AS (
    SELECT barcode, count(*) AS line_count, sum(final_sale) AS sales
    FROM stored_transactions ANTI JOIN (FROM stored_products WHERE brand <> 'BRAND NOT KNOWN') USING (barcode)
    WHERE barcode IS NOT NULL AND final_quantity > 0 AND final_sale > 0
    GROUP BY barcode
)
SELECT row_number() OVER by_sales AS place, barcode,
       EXISTS (FROM stored_products p WHERE p.barcode = gaps.barcode) AS in_catalog,
       line_count, sales::DOUBLE AS total_sales,
       100 * (sum(sales) OVER by_sales)::DOUBLE / (sum(sales) OVER ())::DOUBLE AS cumulative_percent
FROM gaps
WINDOW by_sales AS (ORDER BY sales DESC, barcode)
