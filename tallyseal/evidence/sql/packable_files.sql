SELECT bundle_id, file_name, sha256(content) AS digest, strlen(content) AS size
FROM evidence_files
WHERE NOT starts_with(file_name, '.') AND NOT ends_with(file_name, 'MANIFEST.sha256')
