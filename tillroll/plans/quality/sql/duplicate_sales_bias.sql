WITH versions AS (
    SELECT 'raw' AS version, barcode, final_sale FROM $clean_transactions
    UNION ALL
    SELECT 'item', barcode, final_sale FROM $reconcile_receipt_items
    UNION ALL
    SELECT 'receipt', barcode, final_sale FROM $ingest_transactions
), brands AS (
    SELECT brand,
           coalesce(sum(final_sale) FILTER (version = 'raw'), 0) AS delivered,
           coalesce(sum(final_sale) FILTER (version = 'item'), 0) AS items,
           coalesce(sum(final_sale) FILTER (version = 'receipt'), 0) AS loaded
    FROM versions LEFT JOIN $ingest_products USING (barcode)
    GROUP BY brand
    HAVING bool_or(version = 'raw')
)
SELECT brand, delivered::DOUBLE AS raw_sales, items::DOUBLE AS item_sales, loaded::DOUBLE AS receipt_sales,
       100 * (delivered - items)::DOUBLE / nullif(item_sales, 0) AS raw_excess_percent,
       100 * (items - loaded)::DOUBLE / nullif(item_sales, 0) AS receipt_loss_percent
FROM brands
