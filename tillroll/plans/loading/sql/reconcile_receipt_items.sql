WITH items AS (
    SELECT max(line_no) AS last_line_no, receipt_id, barcode, count(*) AS copies,
           greatest(count(DISTINCT purchase_date), count(DISTINCT scan_date), count(DISTINCT store_name),
                    count(DISTINCT user_id), count(DISTINCT final_quantity), count(DISTINCT final_sale)) > 1
           AS conflicted,
           CASE WHEN conflicted
                THEN arg_max(struct_pack(purchase_date, scan_date, store_name, user_id, final_quantity, final_sale),
                             line_no)
                ELSE {'purchase_date': max(purchase_date), 'scan_date': max(scan_date),
                      'store_name': max(store_name), 'user_id': max(user_id),
                      'final_quantity': max(final_quantity), 'final_sale': max(final_sale)} END AS item
    FROM $clean_transactions
    GROUP BY receipt_id, barcode, CASE WHEN receipt_id IS NULL THEN line_no END
)
SELECT last_line_no AS line_no, receipt_id, item.purchase_date, item.scan_date, item.store_name, item.user_id,
       barcode, item.final_quantity, item.final_sale, copies, conflicted
FROM items
