WITH delivered AS (FROM $clean_transactions)
SELECT receipt_id, date_trunc('month', scan_date)::DATE AS scan_month, count(*) AS stored_lines,
       sum(coalesce(final_sale, 0))::DOUBLE AS stored_sales
FROM stored_transactions SEMI JOIN delivered USING (receipt_id)
GROUP BY ALL
