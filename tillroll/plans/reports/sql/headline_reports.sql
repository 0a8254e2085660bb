-- Expects relations named transactions, users and products.
SELECT 'top_brands' AS report, brand AS label, place, total_sales FROM $ranked_brand_sales WHERE place <= 5
UNION ALL BY NAME
SELECT 'generation_share' AS report, * RENAME (generation AS label, generation_order AS place) FROM $generation_shares
UNION ALL BY NAME
SELECT 'brand_scorecard' AS report, * RENAME (brand AS label) FROM $scorecard
