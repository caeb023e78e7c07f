SELECT
    summons_number, issue_day AS issue_date, year, month, day(issue_day)::INT AS day, holiday AS public_holiday
FROM prepared LEFT JOIN calendar ON issue_day = holiday
