WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), parts AS MATERIALIZED (
    SELECT *,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed_words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM parts
), windows AS (
    SELECT *,
           string_agg(word, ' ') OVER (reading ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight,
           word = lag(word) OVER reading AS is_echo
    FROM placed_words
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT *, place + 7 <= n_words AND count(*) OVER (PARTITION BY row_no, eight) > 1 AS opens_repeat FROM windows
), covered AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS is_covered
    FROM repeats
), word_counts AS (
    SELECT row_no, count_if(is_covered) AS repeated, count_if(is_echo) AS echoed FROM covered GROUP BY row_no
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*\x24%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0)::BIGINT AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(text, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(text, '!')) AS n_exclamations,
           coalesce(echoed, 0) AS n_echoed_words,
           len([line FOR line IN lines IF NOT regexp_matches(line, '[.!?"''”…。][\x20\x09-\x0D]*\z')]) AS n_unfinished
    FROM parts LEFT JOIN word_counts USING (row_no)
), judged AS (
    SELECT *,
           n_words < 20 AS short,
           100 * n_repeat_words > 30 * n_words AS repetitive,
           10 * n_symbols > n_words AS symbols,
           10 * n_dup_lines > 3 * n_lines AS same_lines,
           word_chars < 3 * n_words OR word_chars > 10 * n_words AS word_length,
           10 * n_letters < 6 * word_chars AS letters,
           2 * n_capitals > n_letters AS capitals,
           5 * n_exclamations > n_words AS exclamations,
           10 * n_echoed_words > 3 * n_words AS echoes,
           10 * n_unfinished > 7 * n_lines AS unfinished
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       short OR repetitive AS base_failed,
       NOT (short OR repetitive OR symbols OR capitals OR exclamations OR echoes)
           AND same_lines::INT + word_length::INT + letters::INT + unfinished::INT <= 1 AS kept,
       (short::INT + 2 * repetitive::INT + 4 * symbols::INT + 8 * same_lines::INT + 16 * word_length::INT
           + 32 * letters::INT + 64 * capitals::INT + 128 * exclamations::INT + 256 * echoes::INT
           + 512 * unfinished::INT)::BIGINT AS failure_bits,
       2 AS policy_version
FROM judged
