-- All columns but the free-text explanation.
WITH pairs AS (FROM metric_readings)
SELECT reading_id, cause, confidence, if(confidence = 'medium', round(inflation), NULL) AS factor
FROM ${diagnosed_pairs}
