SELECT
    delivery_id,
    summons_number,
    plate_id,
    violation_code,
    issue_day AS issue_date,
    day_of_week,
    violation_hour,
    expiry AS expiry_date,
    county
FROM deliveries
WHERE issue_day IS NOT NULL
