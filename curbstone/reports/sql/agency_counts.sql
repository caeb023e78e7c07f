SELECT
    issuing_agency,
    count(*) AS n,
    row_number() OVER (ORDER BY n DESC, issuing_agency NULLS LAST)::INT AS rank
FROM prepared
GROUP BY issuing_agency
QUALIFY rank <= 20
