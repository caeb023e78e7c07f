SELECT
    summons_number,
    plate_id,
    registration_state,
    issue_day AS issue_date,
    expiry AS expiry_date,
    (issue_day - expiry)::INT AS days_overdue
FROM prepared
WHERE expiry < issue_day
