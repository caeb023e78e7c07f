SELECT
    year,
    count(DISTINCT (plate_id, registration_state)) AS vehicles,
    count(DISTINCT (plate_id, registration_state)) FILTER (expiry IS NOT NULL) AS known,
    count(DISTINCT (plate_id, registration_state)) FILTER (expiry < issue_day) AS expired,
    100 * expired / vehicles AS pct_expired
FROM prepared
WHERE plate_id IS NOT NULL AND registration_state IS NOT NULL
GROUP BY year
