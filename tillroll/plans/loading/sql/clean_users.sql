SELECT line_no,
       max(as_text) FILTER (column_name = 'id') AS id,
       max(as_time) FILTER (column_name = 'created_date') AS created_date,
       max(as_time) FILTER (column_name = 'birth_date') AS birth_date,
       max(as_text) FILTER (column_name = 'state') AS state,
       max(as_text) FILTER (column_name = 'language') AS language,
       max(as_text) FILTER (column_name = 'gender') AS gender,
       bool_and(NOT failed) FILTER (column_name = 'id' AND present IS NOT NULL) AS id_valid
FROM $export_cells
WHERE table_name = 'users'
GROUP BY line_no
