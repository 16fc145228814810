-- Each archived line with its unquoted fields, and whether they all have their type's format.
WITH split AS (
    SELECT
        *,
        CASE feed
            WHEN 'users' THEN ['bigint', 'date', 'text', 'text']
            WHEN 'usage_events' THEN ['bigint', 'bigint', 'timestamp', 'text', 'bigint']
            WHEN 'subscriptions' THEN ['bigint', 'bigint', 'text', 'date', 'double']
            WHEN 'refunds' THEN ['bigint', 'bigint', 'date', 'double']
        END AS kinds,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(if(token LIKE '"%', replace(token[2:-2], '""', '"'), token), '')
            FOR token IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM feed_lines
)
SELECT *, coalesce(line_no != 1 AND len(fields) = len(kinds) AND list_bool_and([
    field IS NULL OR CASE kinds[i]
        WHEN 'bigint' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(field, '-?\d+(\.\d\d?)?')
        WHEN 'date' THEN len(field) = 10 AND try_cast(field AS DATE)::VARCHAR IS NOT DISTINCT FROM field
        WHEN 'timestamp' THEN len(field) = 19 AND try_cast(field AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM field
        ELSE true
    END
    FOR field, i IN fields
]), false) AS loads
FROM split
