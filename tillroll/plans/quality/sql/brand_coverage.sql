SELECT CASE WHEN scanned IS NULL THEN 'unsold_product'
            WHEN t.barcode IS NULL THEN 'no_barcode'
            WHEN p.barcode IS NULL THEN 'no_product'
            WHEN brand IS NULL THEN 'no_brand'
            ELSE 'branded' END AS coverage,
       count(*) AS row_count, count(DISTINCT coalesce(t.barcode, p.barcode)) AS barcodes,
       sum(final_sale)::DOUBLE AS total_sales
FROM (SELECT *, true AS scanned FROM stored_transactions) t FULL JOIN stored_products p ON t.barcode = p.barcode
GROUP BY coverage
