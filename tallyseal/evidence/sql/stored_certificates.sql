-- The readable certificate files with their members.
SELECT file_id, bundle_id, team, unnest(from_json(document, '{
    "metric": "VARCHAR", "owner": "VARCHAR", "as_of": "VARCHAR", "checksum": "VARCHAR",
    "semantic_value": "DOUBLE", "reference_value": "DOUBLE", "variance_pct": "DOUBLE",
    "gates": [{"name": "VARCHAR", "status": "VARCHAR", "detail": "VARCHAR"}]
}'))
FROM (SELECT *, if(json_valid(content), content, 'null') AS document FROM evidence_files)
WHERE starts_with(file_name, 'metric_certificate_') AND ends_with(file_name, '.json')
    AND json_type(document, '$.metric') = 'VARCHAR' AND json_type(document, '$.gates') = 'ARRAY'
