SELECT line_no,
       max(as_text) FILTER (column_name = 'category_1') AS category_1,
       max(as_text) FILTER (column_name = 'category_2') AS category_2,
       max(as_text) FILTER (column_name = 'category_3') AS category_3,
       max(as_text) FILTER (column_name = 'category_4') AS category_4,
       max(as_text) FILTER (column_name = 'manufacturer') AS manufacturer,
       max(as_text) FILTER (column_name = 'brand') AS brand,
       max(as_integer) AS barcode
FROM $export_cells
WHERE table_name = 'products'
GROUP BY line_no
