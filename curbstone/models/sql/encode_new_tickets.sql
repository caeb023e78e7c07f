WITH
weekdays AS (SELECT day_of_week AS level, count(*) AS n FROM usable GROUP BY ALL),
agencies AS (SELECT issuing_agency AS level, count(*) AS n FROM usable GROUP BY ALL),
arrivals AS (
    SELECT
        *,
        (SELECT coalesce(list(level ORDER BY n DESC, level), []) FROM weekdays) AS weekdays,
        (SELECT coalesce(list(level ORDER BY n DESC, level), []) FROM agencies) AS agencies
    FROM deliveries
    WHERE day_of_week IS NOT NULL AND violation_hour IS NOT NULL AND issuer_precinct IS NOT NULL
        AND issuing_agency IS NOT NULL AND violation_code IS NOT NULL
)
SELECT
    delivery_id,
    coalesce(list_position(weekdays, day_of_week) - 1, len(weekdays))::INT AS weekday_index,
    coalesce(list_position(agencies, issuing_agency) - 1, len(agencies))::INT AS agency_index,
    (
        [(level = day_of_week)::INT FOR level IN weekdays]
        || [(level = issuing_agency)::INT FOR level IN agencies]
        || [violation_hour, issuer_precinct, violation_code]
    )::DOUBLE[] AS features
FROM arrivals
