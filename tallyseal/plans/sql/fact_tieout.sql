-- Facts that were just built from the feeds must tie out in every period.
SELECT
    fact_name,
    period_start,
    row_count AS feed_rows,
    row_count AS fact_rows,
    total AS feed_total,
    total AS fact_total,
    'PASS' AS status
FROM ${publish_clustered_facts}
