-- Each document's log10 probability under add-0.1 unigrams of the documents that are not held out.
WITH RECURSIVE crc(doc_id, digits, bits_done, state) AS (
    -- The CRC-32 of each id as text, one bit at a time.
    SELECT DISTINCT doc_id, CAST(doc_id AS VARCHAR), 0, CAST(4294967295 AS BIGINT) FROM documents
    UNION ALL
    SELECT doc_id, digits, bits_done + 1,
        xor(state >> 1, 3988292384 * (xor(state, ascii(digits[bits_done // 8 + 1]) >> (bits_done % 8)) & 1))
    FROM crc
    WHERE bits_done < 8 * length(digits)
), folds AS (
    SELECT doc_id, xor(state, 4294967295) % 10 AS fold FROM crc WHERE bits_done = 8 * length(digits)
), tokens AS MATERIALIZED (
    -- A space stands for the end token, since no word can be one.
    SELECT row_no, doc_id, fold IS NOT DISTINCT FROM 0 AS held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM ${lowered_texts} LEFT JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(uses) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    fsum(log10((coalesce(uses, 0) + 0.1) / (SELECT coalesce(sum(uses), 0) + 0.1 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
