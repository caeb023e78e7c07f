SELECT
    year, vehicle_make,
    count(*) AS n,
    row_number() OVER (PARTITION BY year ORDER BY n DESC, vehicle_make NULLS LAST)::INT AS rank
FROM prepared
GROUP BY year, vehicle_make
QUALIFY rank <= 20
