WITH receipts AS (
    SELECT receipt_id, min(scan_date) AS scan_time, list(user_id) AS scanners,
           list_sort(list(DISTINCT (purchase_date, store_name, barcode, final_quantity, final_sale))) AS items
    FROM stored_transactions
    WHERE receipt_id IS NOT NULL
    GROUP BY receipt_id
)
SELECT receipt_id, first_value(receipt_id) OVER same_items AS original_receipt_id, len(items) AS item_count,
       list_has_any(scanners, first_value(scanners) OVER same_items) AS same_user,
       (epoch_us(scan_time) - epoch_us(first_value(scan_time) OVER same_items)) / 1e6 AS seconds_later
FROM receipts
WINDOW same_items AS (PARTITION BY items ORDER BY scan_time NULLS LAST, receipt_id)
QUALIFY receipt_id <> original_receipt_id
