SELECT column_name, raw_value, cleaned AS cleaned_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM $export_cells
WHERE column_name IN ('gender', 'state', 'language', 'brand', 'manufacturer', 'store_name')
GROUP BY column_name, raw_value, cleaned
