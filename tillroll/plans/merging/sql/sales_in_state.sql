-- Expects relations named transactions, users and products.
SELECT report, NULL::DATE AS purchase_month, label, place, total_sales FROM $headline_reports
UNION ALL
SELECT 'monthly_brand_sales', date_trunc('month', purchase_date)::DATE, brand, NULL,
       sum(coalesce(final_sale, 0))::DOUBLE
FROM transactions JOIN products USING (barcode)
WHERE final_quantity > 0 AND brand IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY ALL
