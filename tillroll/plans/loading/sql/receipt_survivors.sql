-- The one row that stands for each receipt with duplicates.
WITH items AS (
    SELECT receipt_id, barcode, max(line_no) AS line_no,
           unnest(CASE
               WHEN greatest(count(DISTINCT purchase_date), count(DISTINCT scan_date), count(DISTINCT store_name),
                             count(DISTINCT user_id), count(DISTINCT final_quantity), count(DISTINCT final_sale)) > 1
               THEN arg_max(struct_pack(purchase_date, scan_date, store_name, user_id, final_quantity, final_sale),
                            line_no)
               ELSE {'purchase_date': max(purchase_date), 'scan_date': max(scan_date),
                     'store_name': max(store_name), 'user_id': max(user_id),
                     'final_quantity': max(final_quantity), 'final_sale': max(final_sale)} END)
    FROM $flagged_transactions
    WHERE flagged
    GROUP BY receipt_id, barcode
)
SELECT receipt_id,
       unnest(CASE
           WHEN greatest(count(DISTINCT purchase_date), count(DISTINCT scan_date), count(DISTINCT store_name),
                         count(DISTINCT user_id), count(DISTINCT barcode), count(DISTINCT final_quantity),
                         count(DISTINCT final_sale)) > 1
           THEN arg_max(struct_pack(purchase_date, scan_date, store_name, user_id, barcode, final_quantity,
                                    final_sale), line_no)
           ELSE {'purchase_date': max(purchase_date), 'scan_date': max(scan_date), 'store_name': max(store_name),
                 'user_id': max(user_id), 'barcode': max(barcode),
                 'final_quantity': max(final_quantity), 'final_sale': max(final_sale)} END)
FROM items
GROUP BY receipt_id
