WITH unrepaired AS (
    WITH transactions AS (FROM stored_transactions), users AS (FROM stored_users), products AS (FROM stored_products)
    SELECT brand, exact_sales AS earlier_sales FROM $ranked_brand_sales
), repaired AS (
    WITH transactions AS (
        SELECT t.* REPLACE (coalesce(repaired_id, t.user_id) AS user_id)
        FROM stored_transactions t
        ANTI JOIN (FROM $rescanned_receipts WHERE same_user OR item_count >= 3) USING (receipt_id)
        LEFT JOIN $orphan_id_repair USING (user_id)
    ), products AS (
        SELECT barcode, nullif(canonical_brand, 'BRAND NOT KNOWN') AS brand
        FROM stored_products JOIN $brand_spelling_clusters USING (brand)
    ), users AS (FROM stored_users)
    SELECT * FROM $ranked_brand_sales
)
SELECT place::BIGINT AS place, brand, total_sales, earlier_sales::DOUBLE AS unrepaired_sales,
       100 * (exact_sales - earlier_sales)::DOUBLE / nullif(unrepaired_sales, 0) AS change_percent
FROM repaired LEFT JOIN unrepaired USING (brand)
