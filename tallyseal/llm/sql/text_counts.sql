-- The counts of words, symbols and repetitions behind the quality rules.
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS tokens,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT row_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM split
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM placed
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT inside) AS n_covered
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS inside FROM repeated)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(tokens) AS n_words,
    CAST(coalesce(list_sum([length(word) FOR word IN tokens]), 0) AS BIGINT) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
