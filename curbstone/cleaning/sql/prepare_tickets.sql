SELECT *
    EXCLUDE (delivery_id, received_at, issued, issue_day, expiry, county)
    REPLACE (issue_day AS issue_date, expiry AS vehicle_expiration_date)
FROM prepared
