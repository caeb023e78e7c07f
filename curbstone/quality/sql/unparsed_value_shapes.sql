WITH failures AS (
    SELECT column_name, value, count(*) AS tickets
    FROM (
        SELECT 'issue_date' AS column_name, issue_date AS value FROM parsed WHERE issue_day IS NULL
        UNION ALL
        SELECT 'violation_time', violation_time FROM parsed WHERE violation_hour IS NULL
        UNION ALL
        SELECT 'vehicle_expiration_date', vehicle_expiration_date::VARCHAR FROM parsed WHERE expiry IS NULL
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    column_name,
    regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    sum(tickets)::BIGINT AS n,
    count(*) AS distinct_n,
    first(value ORDER BY tickets DESC, value) AS example
FROM failures
GROUP BY ALL
