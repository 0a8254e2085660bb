WITH tested AS (
    SELECT receipt_id, final_sale,
           unnest(['word_zero', 'unreadable', 'fractional', 'negative', 'sale_without_quantity']) AS anomaly,
           unnest([trimmed = 'zero', failed, final_quantity % 1 <> 0, final_quantity < 0,
                   final_sale > 0 AND (trimmed = 'zero' OR final_quantity = 0)]) AS met
    FROM $export_cells JOIN $clean_transactions USING (line_no)
    WHERE column_name = 'final_quantity'
)
SELECT anomaly, count(met) AS row_count, count(DISTINCT receipt_id) AS receipts,
       sum(final_sale)::DOUBLE AS total_sales
FROM (SELECT unnest(['word_zero', 'unreadable', 'fractional', 'negative', 'sale_without_quantity']) AS anomaly)
LEFT JOIN (FROM tested WHERE met) USING (anomaly)
GROUP BY anomaly
