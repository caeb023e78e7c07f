SELECT
    vehicle_age,
    count(*) AS n,
    row_number() OVER (ORDER BY n DESC, vehicle_age NULLS LAST)::INT AS rank
FROM (SELECT 2023 - if(vehicle_year = 0, 2023, vehicle_year)::BIGINT AS vehicle_age FROM prepared)
GROUP BY vehicle_age
QUALIFY rank <= 20
