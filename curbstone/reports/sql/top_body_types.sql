SELECT
    year, vehicle_body_type,
    count(*) AS n,
    row_number() OVER (PARTITION BY year ORDER BY n DESC, vehicle_body_type NULLS LAST)::INT AS rank
FROM prepared
GROUP BY year, vehicle_body_type
QUALIFY rank <= 30
