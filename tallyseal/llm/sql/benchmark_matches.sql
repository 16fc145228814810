-- Scores every document that shares a term with an item, without an index or bounds.
WITH
    texts AS MATERIALIZED (
        SELECT doc_id, row_no AS document, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM ${lowered_texts}
    ),
    totals AS (SELECT count(*) FILTER (len(terms) > 0) AS n_documents, sum(len(terms)) AS n_terms FROM texts),
    postings AS (
        SELECT document, doc_id, term, m, count(*) AS tf
        FROM (
            SELECT document, doc_id, unnest(terms) AS term, 10 + (90 * len(terms) * n_documents) // n_terms AS m
            FROM texts, totals
        )
        GROUP BY ALL
    ),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, totals
        GROUP BY term, n_documents
    ),
    asked AS (
        SELECT DISTINCT item_id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
        FROM benchmark, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found (term)
    ),
    scores AS (
        SELECT item_id, document, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM asked JOIN weights USING (term) JOIN postings USING (term)
        GROUP BY ALL
    )
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
