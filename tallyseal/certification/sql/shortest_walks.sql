-- Least numbers of steps along a relation "edges" that the including statement defines.
-- No shortest walk has more steps than its run has edges, which ends the recursion on cycles.
WITH RECURSIVE walks AS (
    SELECT run_id, metric, input, 1 AS steps, count(*) OVER (PARTITION BY run_id) AS most FROM edges
    UNION
    SELECT walks.run_id, walks.metric, edges.input, steps + 1, most
    FROM walks JOIN edges ON edges.run_id = walks.run_id AND edges.metric = walks.input
    WHERE steps < most
)
SELECT run_id, metric, input AS upstream_metric, min(steps) AS distance FROM walks GROUP BY ALL
