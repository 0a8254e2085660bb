WITH records AS (
    SELECT *, NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){1,8}') AS malformed
    FROM transaction_csv_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND replace(line_text, ' ', '') <> ''
), split_records AS (
    SELECT *, CASE WHEN NOT malformed THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)
           ] END AS fields
    FROM records
), cells AS (
    SELECT *, [
               CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                       '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                    THEN field END
               FOR field IN fields
           ] AS cell
    FROM split_records
)
SELECT line_no, file_name, malformed, cell[1] AS receipt_id, cell[2] AS purchase_date, cell[3] AS scan_date,
       cell[4] AS store_name, cell[5] AS user_id, cell[6] AS barcode, cell[7] AS final_quantity,
       cell[8] AS final_sale
FROM cells
