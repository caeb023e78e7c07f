SELECT
    year, violation_code,
    count(*) AS n,
    row_number() OVER (PARTITION BY year ORDER BY n DESC, violation_code NULLS LAST)::INT AS rank
FROM prepared
GROUP BY year, violation_code
QUALIFY rank <= 20
