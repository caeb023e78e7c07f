SELECT
    violation_code, vehicle_body_type, registration_state,
    count(*) AS n,
    row_number() OVER (
        ORDER BY n DESC, violation_code NULLS LAST, vehicle_body_type NULLS LAST, registration_state NULLS LAST
    )::INT AS rank
FROM prepared
GROUP BY violation_code, vehicle_body_type, registration_state
QUALIFY rank <= 20
