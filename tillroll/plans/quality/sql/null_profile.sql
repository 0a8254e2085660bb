WITH tables (table_name, row_count, value_counts) AS (
    SELECT 'transactions', count(*), map {
        'receipt_id': count(receipt_id), 'purchase_date': count(purchase_date), 'scan_date': count(scan_date),
        'store_name': count(store_name), 'user_id': count(user_id), 'barcode': count(barcode),
        'final_quantity': count(final_quantity), 'final_sale': count(final_sale)}
    FROM stored_transactions
    UNION ALL
    SELECT 'users', count(*), map {
        'id': count(id), 'created_date': count(created_date), 'birth_date': count(birth_date),
        'state': count(state), 'language': count(language), 'gender': count(gender)}
    FROM stored_users
    UNION ALL
    SELECT 'products', count(*), map {
        'category_1': count(category_1), 'category_2': count(category_2), 'category_3': count(category_3),
        'category_4': count(category_4), 'manufacturer': count(manufacturer), 'brand': count(brand),
        'barcode': count(barcode)}
    FROM stored_products
)
SELECT table_name, counted.key AS column_name, row_count, row_count - counted.value AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM (SELECT *, unnest(map_entries(value_counts)) AS counted FROM tables)
