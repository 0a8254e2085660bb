WITH items AS (
    SELECT * EXCLUDE (line_no, copies, conflicted) FROM $reconcile_receipt_items WHERE receipt_id IS NOT NULL
)
SELECT *, 'kept' AS outcome FROM stored_transactions ANTI JOIN items USING (receipt_id)
UNION ALL
SELECT *, 'replaced' FROM items SEMI JOIN stored_transactions USING (receipt_id)
UNION ALL
SELECT *, 'inserted' FROM items ANTI JOIN stored_transactions USING (receipt_id)
