SELECT
    row_number() OVER (
        ORDER BY issue_day, summons_number NULLS LAST, plate_id NULLS LAST, violation_code NULLS LAST,
            violation_time NULLS LAST
    )::INT AS row_no,
    issue_day AS issue_date,
    summons_number,
    plate_id,
    violation_code,
    violation_time,
    violation_hour
FROM prepared
QUALIFY row_no <= 20
