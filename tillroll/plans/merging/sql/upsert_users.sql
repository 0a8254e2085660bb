WITH was AS (
    SELECT id, min(created_date) AS created_date, min(birth_date) AS birth_date, min(state) AS state,
           min(language) AS language, min(gender) AS gender
    FROM stored_users
    WHERE id IS NOT NULL
    GROUP BY id
), sent AS (
    SELECT id, arg_max(created_date, line_no) AS created_date, arg_max(birth_date, line_no) AS birth_date,
           arg_max(state, line_no) AS state, arg_max(language, line_no) AS language,
           arg_max(gender, line_no) AS gender
    FROM $clean_users
    WHERE id IS NOT NULL
    GROUP BY id
), merged AS (
    SELECT coalesce(sent.id, was.id) AS id, coalesce(sent.created_date, was.created_date) AS created_date,
           coalesce(sent.birth_date, was.birth_date) AS birth_date, coalesce(sent.state, was.state) AS state,
           coalesce(sent.language, was.language) AS language, coalesce(sent.gender, was.gender) AS gender,
           was.id IS NULL AS is_new,
           concat_ws(',',
               if(nullif(sent.created_date, was.created_date) IS NULL, NULL, 'created_date'),
               if(nullif(sent.birth_date, was.birth_date) IS NULL, NULL, 'birth_date'),
               if(nullif(sent.state, was.state) IS NULL, NULL, 'state'),
               if(nullif(sent.language, was.language) IS NULL, NULL, 'language'),
               if(nullif(sent.gender, was.gender) IS NULL, NULL, 'gender')) AS changed_columns
    FROM was FULL JOIN sent ON was.id = sent.id
)
SELECT * EXCLUDE (is_new, changed_columns),
       CASE WHEN is_new THEN 'inserted' WHEN changed_columns <> '' THEN 'updated' ELSE 'unchanged' END AS outcome,
       changed_columns
FROM merged
