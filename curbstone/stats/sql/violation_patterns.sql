WITH
coded AS (SELECT * FROM prepared WHERE violation_code IS NOT NULL),
counts AS (
    SELECT
        plate_type, registration_state, vehicle_body_type, vehicle_make, issuing_agency, street_name,
        day_of_week, violation_hour, violation_code,
        (8 - bit_count(grouping(
            plate_type, registration_state, vehicle_body_type, vehicle_make, issuing_agency, street_name,
            day_of_week, violation_hour
        )))::INT AS pattern_size,
        count(*) AS n
    FROM coded
    GROUP BY violation_code, CUBE (
        plate_type, registration_state, vehicle_body_type, vehicle_make, issuing_agency, street_name,
        day_of_week, violation_hour
    )
),
patterns AS (
    SELECT
        *,
        sum(n) OVER (
            PARTITION BY plate_type, registration_state, vehicle_body_type, vehicle_make, issuing_agency,
                street_name, day_of_week, violation_hour
        )::BIGINT AS pattern_n
    FROM counts
    WHERE pattern_size > 0 AND pattern_size = list_count([
        plate_type, registration_state, vehicle_body_type, vehicle_make, issuing_agency, street_name,
        day_of_week, violation_hour::VARCHAR
    ])
),
codes AS (SELECT violation_code, count(*) / (SELECT count(*) FROM coded) AS share FROM coded GROUP BY violation_code)
SELECT patterns.*, n / pattern_n AS confidence, n / pattern_n / share AS lift
FROM patterns JOIN codes USING (violation_code)
WHERE 200 * n >= (SELECT count(*) FROM coded)
