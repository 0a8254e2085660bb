WITH users AS (
    SELECT *, id IS NOT NULL AND count(*) OVER (PARTITION BY id, created_date) > 1 AS flagged FROM $clean_users
)
SELECT id, created_date, birth_date, state, language, gender
FROM users
QUALIFY NOT bool_or(flagged) OVER (PARTITION BY id)
UNION ALL
SELECT id,
       unnest(CASE
           WHEN greatest(count(DISTINCT created_date), count(DISTINCT birth_date), count(DISTINCT state),
                         count(DISTINCT language), count(DISTINCT gender)) > 1
           THEN arg_max(struct_pack(created_date, birth_date, state, language, gender), line_no)
           ELSE {'created_date': max(created_date), 'birth_date': max(birth_date), 'state': max(state),
                 'language': max(language), 'gender': max(gender)} END)
FROM users
WHERE flagged
GROUP BY id
