WITH
gaps AS (
    SELECT
        plate_id,
        registration_state,
        issue_day,
        issue_day - lag(issue_day) OVER (PARTITION BY plate_id, registration_state ORDER BY issue_day) AS gap
    FROM deliveries
    WHERE plate_id IS NOT NULL AND registration_state IS NOT NULL AND issue_day IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 7) OVER (PARTITION BY plate_id, registration_state ORDER BY issue_day) AS run
    FROM gaps
)
SELECT plate_id, registration_state, min(issue_day) AS first_day, max(issue_day) AS last_day, count(*) AS n
FROM numbered
GROUP BY plate_id, registration_state, run
HAVING n >= 2
