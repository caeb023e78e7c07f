WITH
by_code AS (
    SELECT street_code1, county, count(*) AS n
    FROM prepared
    WHERE county IS NOT NULL AND street_code1 > 0
    GROUP BY street_code1, county
    QUALIFY row_number() OVER (PARTITION BY street_code1 ORDER BY n DESC, county) = 1
),
by_name AS (
    SELECT street_name, county, count(*) AS n
    FROM prepared
    WHERE county IS NOT NULL
    GROUP BY street_name, county
    QUALIFY row_number() OVER (PARTITION BY street_name ORDER BY n DESC, county) = 1
)
SELECT
    summons_number,
    street_code1,
    street_name,
    violation_county,
    coalesce(by_code.county, by_name.county) AS county,
    CASE WHEN by_code.n > 0 THEN 'street_code' WHEN by_name.n > 0 THEN 'street_name' END AS basis,
    coalesce(by_code.n, by_name.n, 0) AS support
FROM prepared LEFT JOIN by_code USING (street_code1) LEFT JOIN by_name USING (street_name)
WHERE prepared.county IS NULL
