SELECT
    street_name,
    count(*) AS n,
    row_number() OVER (ORDER BY n DESC, street_name NULLS LAST)::INT AS rank
FROM prepared
GROUP BY street_name
QUALIFY rank <= 20
