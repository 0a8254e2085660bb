-- One row per delivered cell, with what it means.
WITH cells AS (
    SELECT 'transactions' AS table_name, line_no,
           unnest(['receipt_id', 'purchase_date', 'scan_date', 'store_name', 'user_id', 'barcode',
                   'final_quantity', 'final_sale']) AS column_name,
           unnest([receipt_id, purchase_date, scan_date, store_name, user_id, barcode,
                   final_quantity, final_sale]) AS raw_value,
           unnest(range(8)) AS column_no
    FROM transaction_export
    UNION ALL
    SELECT 'users', line_no,
           unnest(['id', 'created_date', 'birth_date', 'state', 'language', 'gender']),
           unnest([id, created_date, birth_date, state, language, gender]),
           unnest(range(6))
    FROM user_export
    UNION ALL
    SELECT 'products', line_no,
           unnest(['category_1', 'category_2', 'category_3', 'category_4', 'manufacturer', 'brand', 'barcode']),
           unnest([category_1, category_2, category_3, category_4, manufacturer, brand, barcode]),
           unnest(range(7))
    FROM product_export
), trimmed_cells AS (
    SELECT *,
           regexp_replace(raw_value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g') AS trimmed,
           CASE WHEN column_name LIKE '%date' THEN 'datetime'
                WHEN column_name = 'barcode' THEN 'integer'
                WHEN column_name LIKE 'final%' THEN 'float'
                ELSE 'string' END AS check_type
    FROM cells
), present_cells AS (
    SELECT *,
           CASE WHEN trimmed NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                     '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                 AND NOT (check_type = 'float' AND trimmed = 'zero')
                 AND NOT (check_type = 'integer' AND regexp_full_match(trimmed, '-0*1(\.0*)?'))
                THEN trimmed END AS present
    FROM trimmed_cells
), typed_cells AS (
    SELECT *,
           CASE WHEN check_type <> 'string' THEN NULL
                WHEN column_name <> 'gender' THEN present
                WHEN present ILIKE '%non%binary%' THEN 'non-binary'
                WHEN present ILIKE '%not%list%' OR present ILIKE '%not%specifi%' OR present ILIKE '%prefer%not%'
                THEN 'not listed'
                ELSE present END AS as_text,
           CASE WHEN check_type = 'datetime' AND present NOT LIKE '0000%' AND regexp_full_match(present,
                     '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( ?(Z|UTC|[+-]\d\d:\d\d))?)?')
                THEN TRY_CAST(regexp_extract(present, '^.{10}(.{9}(\.\d+)?)?') AS TIMESTAMP) END AS as_time,
           CASE WHEN check_type = 'integer' AND regexp_full_match(present, '[+-]?(\d+\.?0*|\.0+)')
                THEN TRY_CAST(regexp_replace(present, '^([+-]?)(\d*).*', '\10\2') AS BIGINT) END AS as_integer,
           CASE WHEN check_type = 'float' AND regexp_full_match(present, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(TRY_CAST(regexp_extract(present, '^[^.]*(\.\d{0,5})?') AS DECIMAL(38, 5))
                              AS DECIMAL(18, 4)) END AS as_amount
    FROM present_cells
)
SELECT *,
       coalesce(as_text, as_time::VARCHAR, as_integer::VARCHAR, as_amount::VARCHAR) AS cleaned,
       present IS NOT NULL AND CASE
           WHEN column_name = 'receipt_id'
           THEN NOT regexp_matches(present, '[[:alnum:]]{8}(-[[:alnum:]]{4}){3}-[[:alnum:]]{12}')
           WHEN column_name IN ('user_id', 'id') THEN NOT regexp_matches(present, '[[:alnum:]]{24}')
           ELSE cleaned IS NULL END AS failed
FROM typed_cells
