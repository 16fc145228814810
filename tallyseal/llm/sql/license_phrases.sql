-- The places at which each document has a base license phrase word for word.
WITH phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'), ('cc-by-nc', 'cc by nc')
), split AS MATERIALIZED (
    SELECT row_no, doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM ${lowered_texts}
), ahead AS (
    SELECT row_no, place, string_agg(word || ' ', '') OVER next_four AS wording
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW next_four AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), found AS (
    SELECT
        row_no,
        count(*) AS places,
        min(place) AS first_word,
        max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS names
    FROM ahead JOIN phrases ON starts_with(wording, phrase || ' ')
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(places, 0) AS n_base,
    first_word,
    last_word,
    coalesce(names, '') AS base_labels
FROM split LEFT JOIN found USING (row_no)
