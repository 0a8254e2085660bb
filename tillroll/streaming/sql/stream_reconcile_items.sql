SELECT * EXCLUDE (line_no) FROM $reconcile_receipt_items WHERE receipt_id IS NOT NULL
