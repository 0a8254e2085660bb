SELECT * EXCLUDE (line_no, flagged, reconciled) FROM $flagged_transactions WHERE NOT reconciled
UNION ALL
SELECT * FROM $receipt_survivors
