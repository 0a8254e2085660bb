WITH births AS (SELECT min(birth_date)::DATE AS birth_day FROM stored_users WHERE id IS NOT NULL GROUP BY id),
counted AS (SELECT birth_day, count(*) AS accounts FROM births WHERE birth_day IS NOT NULL GROUP BY birth_day)
SELECT birth_day, accounts,
       (SELECT count(*) FROM births b WHERE year(b.birth_day) = year(c.birth_day) AND b.birth_day <> c.birth_day) / 364
       AS expected_accounts,
       CASE WHEN year(birth_day) BETWEEN 1900 AND 1924 THEN 'The Greatest Generation'
            WHEN year(birth_day) BETWEEN 1925 AND 1945 THEN 'The Silent Generation'
            WHEN year(birth_day) BETWEEN 1946 AND 1964 THEN 'Baby Boomers'
            WHEN year(birth_day) BETWEEN 1965 AND 1979 THEN 'Generation X'
            WHEN year(birth_day) BETWEEN 1980 AND 1994 THEN 'Millennials'
            WHEN year(birth_day) BETWEEN 1995 AND 2012 THEN 'Generation Z'
            WHEN year(birth_day) BETWEEN 2013 AND 2025 THEN 'Gen Alpha' END AS generation
FROM counted c
WHERE accounts >= 10 AND accounts > 10 * expected_accounts
