WITH
    manifests AS (FROM evidence_files WHERE file_name = 'MANIFEST.sha256'),
    listed AS (
        SELECT bundle_id, line[67:] AS file_name, list(DISTINCT line[:64]) AS digests
        FROM (SELECT bundle_id, unnest(string_split(content, chr(10))) AS line FROM manifests)
        WHERE regexp_full_match(line, '[0-9a-f]{64}  .+')
        GROUP BY ALL
    ),
    present AS (FROM ${packable_files} SEMI JOIN manifests USING (bundle_id))
SELECT bundle_id, file_name, CASE
    WHEN digest IS NULL THEN 'missing'
    WHEN digests IS NULL THEN 'unlisted'
    WHEN digests = [digest] THEN 'intact'
    ELSE 'changed'
END AS verdict
FROM listed FULL JOIN present USING (bundle_id, file_name)
