SELECT DISTINCT receipt_id, purchase_date, scan_date, store_name, user_id, barcode, final_quantity, final_sale
FROM $clean_transactions
WHERE receipt_id IS NOT NULL AND scan_date IS NOT NULL
