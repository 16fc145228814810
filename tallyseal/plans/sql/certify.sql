-- All columns but the checksum.
WITH governed_side AS ${governed_totals}
SELECT
    metric,
    owner,
    definition_file AS definition_source,
    governed,
    fresh,
    reconciled,
    semantic_value,
    reference_value,
    round(variance_pct, 4) AS variance_pct,
    certified
FROM ${judged_registry}
