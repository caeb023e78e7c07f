SELECT
    vehicle_make, violation_code,
    count(*) AS n,
    row_number() OVER (ORDER BY n DESC, vehicle_make NULLS LAST, violation_code NULLS LAST)::INT AS rank
FROM prepared
GROUP BY vehicle_make, violation_code
QUALIFY rank <= 20
