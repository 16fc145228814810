WITH pairs AS (FROM metric_readings)
SELECT reading_id, status, variance_pct FROM ${reconciled_pairs}
