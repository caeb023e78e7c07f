SELECT
    summons_number,
    plate_id,
    registration_state,
    issue_day AS issue_date,
    count(*) OVER (vehicle RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_365,
    (
        issue_day - max(issue_day) OVER (vehicle RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    )::INT AS days_since_last
FROM prepared
WHERE plate_id IS NOT NULL AND registration_state IS NOT NULL
WINDOW vehicle AS (PARTITION BY plate_id, registration_state ORDER BY issue_day)
