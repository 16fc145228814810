SELECT
    bundle_id,
    (row_number() OVER (bundle ORDER BY metric, file_id))::INT AS position,
    metric,
    owner,
    if(passes, 'CERTIFIED', 'FAILED') AS status,
    coalesce(if(variance_pct < 0, '-', '+') || printf('%.4f', abs(variance_pct)) || '%', 'n/a') AS variance_text,
    checksum[:12] AS checksum_prefix,
    count(*) FILTER (passes) OVER bundle AS certified_count,
    count(*) OVER bundle AS total_count
FROM (SELECT *, len([g FOR g IN gates IF g.status = 'PASS']) = len(gates) AS passes FROM ${stored_certificates})
WINDOW bundle AS (PARTITION BY bundle_id)
