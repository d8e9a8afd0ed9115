WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place,
        word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM placed
    WINDOW along AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows
    WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, triple) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * len(regexp_extract_all(content, '\p{Lu}')) <= 40 * word_chars
        AND 100 * len(regexp_extract_all(content, '[0-9]')) <= 30 * word_chars
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words AS kept
FROM texts LEFT JOIN covered USING (row_id)
