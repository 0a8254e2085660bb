WITH readings AS (
    SELECT table_name, line_no, column_name, present,
           CASE WHEN regexp_full_match(present, '\d{1,2}/\d{1,2}/\d{4}( ([01]\d|2[0-3]):[0-5]\d)?') THEN 'slashes'
                WHEN regexp_full_match(present, '[A-Z][a-z][a-z] \d{1,2}, \d{4}') THEN 'month_name'
                WHEN regexp_full_match(present, '\d{8}') THEN 'compact' END AS form,
           try_strptime(present, ['%m/%d/%Y %H:%M', '%m/%d/%Y', '%b %d, %Y', '%Y%m%d']) AS reading,
           form IS NOT NULL AND year(reading) > 0 AS fits
    FROM $export_cells
    WHERE check_type = 'datetime' AND failed
)
SELECT table_name, line_no, column_name, present AS raw_value,
       CASE WHEN fits THEN form END AS format_name, CASE WHEN fits THEN reading END AS recovered
FROM readings
