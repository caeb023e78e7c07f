SELECT
    year, plate_type,
    count(*) AS n,
    row_number() OVER (PARTITION BY year ORDER BY n DESC, plate_type NULLS LAST)::INT AS rank
FROM prepared
GROUP BY year, plate_type
QUALIFY rank <= 7
