WITH
    kept AS (
        SELECT *, [gate.name FOR gate IN gates IF gate.status IS DISTINCT FROM 'PASS'] AS failed
        FROM ${stored_certificates}
        QUALIFY file_id = max(file_id) OVER (PARTITION BY team, bundle_id, metric)
    ),
    streaks AS (
        SELECT *, row_number() OVER backwards AS age
        FROM kept
        WINDOW backwards AS (PARTITION BY team, metric ORDER BY as_of DESC NULLS LAST, bundle_id DESC)
        QUALIFY min(len(failed)) OVER backwards > 0
    )
SELECT
    team,
    metric,
    owner,
    as_of,
    if(list_aggregate(failed, 'string_agg', ',') = 'fresh', 'STALE', 'FAILED') AS status,
    coalesce(list_aggregate(failed, 'string_agg', ','), '') AS failed_gates,
    count(*) OVER streak AS failing_runs,
    first_value(as_of) OVER (streak ORDER BY age DESC) AS failing_since
FROM streaks
WINDOW streak AS (PARTITION BY team, metric)
QUALIFY age = 1
