SELECT
    street_name,
    row_number() OVER (PARTITION BY street_name ORDER BY count(*) DESC, violation_code)::INT AS rank,
    violation_code,
    count(*) AS n,
    sum(n) OVER (PARTITION BY street_name)::BIGINT AS street_n,
    100 * n / street_n AS pct
FROM prepared
WHERE street_name IS NOT NULL AND violation_code IS NOT NULL
GROUP BY street_name, violation_code
QUALIFY rank <= 3
