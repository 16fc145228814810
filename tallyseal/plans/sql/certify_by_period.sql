-- All columns but the checksum.
WITH
    pairs AS (
        SELECT metric, kind, period_start, semantic_value, reference_value
        FROM ${parity_by_period} JOIN metric_registry USING (metric)
        WHERE coalesce(semantic_value, reference_value) IS NOT NULL
    ),
    tallies AS (
        SELECT
            metric,
            count(*) FILTER (status = 'PASS') AS periods_passed,
            count(*) FILTER (status = 'FAIL') AS periods_failed,
            count(*) FILTER (status = 'SKIP') AS periods_skipped,
            string_agg(coalesce(period_start::VARCHAR, 'null'), ',' ORDER BY period_start NULLS LAST)
                FILTER (status = 'FAIL') AS failures
        FROM metric_registry LEFT JOIN ${reconciled_pairs} USING (metric)
        GROUP BY metric
    )
SELECT
    metric,
    owner,
    governed,
    fresh,
    CASE
        WHEN periods_failed > 0 THEN 'FAIL'
        WHEN periods_skipped > 0 OR periods_passed = 0 THEN 'SKIP'
        ELSE 'PASS'
    END AS reconciled,
    periods_passed,
    periods_failed,
    periods_skipped,
    coalesce(failures, '') AS failed_periods,
    [governed, fresh, reconciled] = ['PASS', 'PASS', 'PASS'] AS certified
FROM (SELECT metric, owner, governed, fresh FROM ${certify}) JOIN tallies USING (metric)
