-- Each row of the documents with a number of its own, and its text with A-Z in lower case.
SELECT
    row_number() OVER () AS row_no,
    doc_id,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
