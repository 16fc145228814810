-- All columns but the checksum.
SELECT
    reading_id,
    run_id,
    metric,
    owner,
    definition_file AS definition_source,
    as_of::VARCHAR AS as_of,
    names.status AS governed,
    lags.status AS fresh,
    totals.status AS reconciled,
    [governed, fresh, reconciled] = ['PASS', 'PASS', 'PASS'] AS certified
FROM metric_readings
JOIN cert_runs USING (run_id)
JOIN ${gate_governed} AS names USING (run_id)
JOIN ${gate_fresh} AS lags USING (reading_id)
JOIN ${gate_reconciled} AS totals USING (reading_id)
