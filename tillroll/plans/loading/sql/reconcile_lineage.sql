WITH losses AS (
    SELECT line_no, receipt_id, flagged, reconciled,
           CASE WHEN NOT reconciled THEN '' ELSE concat_ws(',',
               if(nullif(t.purchase_date, s.purchase_date) IS NULL, NULL, 'purchase_date'),
               if(nullif(t.scan_date, s.scan_date) IS NULL, NULL, 'scan_date'),
               if(nullif(t.store_name, s.store_name) IS NULL, NULL, 'store_name'),
               if(nullif(t.user_id, s.user_id) IS NULL, NULL, 'user_id'),
               if(nullif(t.barcode, s.barcode) IS NULL, NULL, 'barcode'),
               if(nullif(t.final_quantity, s.final_quantity) IS NULL, NULL, 'final_quantity'),
               if(nullif(t.final_sale, s.final_sale) IS NULL, NULL, 'final_sale')) END AS lost_columns
    FROM $flagged_transactions t LEFT JOIN $receipt_survivors s USING (receipt_id)
)
SELECT line_no, receipt_id,
       CASE WHEN NOT reconciled THEN 'untouched'
            WHEN NOT flagged THEN 'dropped_unflagged'
            WHEN lost_columns = '' THEN 'absorbed'
            ELSE 'overruled' END AS fate,
       lost_columns
FROM losses
