-- The reconciliation rule, applied to a relation "pairs" that the including statement defines.
SELECT
    *,
    CASE
        WHEN semantic_value IS NULL OR reference_value IS NULL THEN 'SKIP'
        WHEN kind = 'count' THEN if(semantic_value = reference_value AND NOT isnan(semantic_value), 'PASS', 'FAIL')
        WHEN abs(semantic_value - reference_value) / coalesce(abs(nullif(reference_value, 0)), 1) <= 1e-4 THEN 'PASS'
        ELSE 'FAIL'
    END AS status,
    (semantic_value - reference_value) / nullif(reference_value, 0) * 100 AS variance_pct
FROM pairs
