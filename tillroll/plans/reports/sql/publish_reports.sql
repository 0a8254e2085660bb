WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users), products AS (FROM stored_products)
SELECT 'top_brands' AS report, place, brand AS label, total_sales FROM $ranked_brand_sales WHERE place <= 10
UNION ALL
SELECT 'generation_share', generation_order, generation, total_sales FROM $generation_shares
UNION ALL
SELECT 'brand_scorecard', place, brand, total_sales FROM $scorecard
