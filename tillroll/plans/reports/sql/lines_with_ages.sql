-- Expects relations named transactions and users. Every line, once per user row or without one.
WITH joined AS (
    SELECT *, year(scan_date) - year(birth_date) AS year_gap, birth_date + to_years(year_gap::INT) AS anniversary
    FROM transactions LEFT JOIN users ON user_id = id
)
SELECT * EXCLUDE (year_gap, anniversary),
       (year_gap - (scan_date < anniversary + to_days((day(birth_date) - day(anniversary))::INT))::INT)::INT AS age,
       CASE WHEN year(birth_date) BETWEEN 1900 AND 2025
            THEN len([last FOR last IN [1924, 1945, 1964, 1979, 1994, 2012] IF last < year(birth_date)])::INT
       END AS generation_order,
       ['The Greatest Generation', 'The Silent Generation', 'Baby Boomers', 'Generation X', 'Millennials',
        'Generation Z', 'Gen Alpha'][generation_order + 1] AS generation
FROM joined
