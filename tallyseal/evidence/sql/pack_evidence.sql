SELECT
    bundle_id,
    count(digest) AS file_count,
    coalesce(sum(size), 0)::BIGINT AS total_bytes,
    coalesce(string_agg(digest || '  ' || file_name, chr(10) ORDER BY file_name), '') || chr(10) AS manifest
FROM (SELECT bundle_id FROM evidence_files GROUP BY bundle_id HAVING NOT bool_or(file_name = 'MANIFEST.sha256'))
LEFT JOIN ${packable_files} USING (bundle_id)
GROUP BY bundle_id
