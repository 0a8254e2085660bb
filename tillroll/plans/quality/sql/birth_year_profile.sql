SELECT CASE WHEN birth_date IS NULL THEN 'missing'
            WHEN year(birth_date) <= 1907 THEN 'highly_questionable_old'
            WHEN year(birth_date) <= 2006 THEN 'plausible'
            WHEN year(birth_date) <= 2013 THEN 'moderately_questionable'
            ELSE 'highly_questionable_young' END AS band,
       count(*) AS row_count, count(DISTINCT id) AS distinct_users,
       min(year(birth_date))::INT AS min_year, max(year(birth_date))::INT AS max_year
FROM $clean_users
GROUP BY band
