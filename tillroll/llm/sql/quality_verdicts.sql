-- Every measure is taken of every text, and every rule is applied to it.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
phrases AS (
    SELECT doc_id, place, word = lag(word) OVER w AS is_echo,
           word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
                || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS phrase
    FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT doc_id, is_echo,
           bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS in_repeat
    FROM (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM phrases)
),
repeats AS (
    SELECT doc_id, count(*) FILTER (in_repeat) AS repeated, count(*) FILTER (is_echo) AS echoes
    FROM covered
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR 100 * n_dup_lines > 35 * len(lines)
            OR 100 * echoes > 35 * n_words
            OR 100 * n_symbols > 10 * n_words
            OR 100 * len(regexp_extract_all(body, '\p{Lu}')) > 30 * word_chars
            OR 100 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 60 * word_chars
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
