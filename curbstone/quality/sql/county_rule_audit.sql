WITH precincts AS (
    SELECT violation_precinct, county AS likely_county
    FROM parsed
    WHERE violation_precinct > 0 AND county IS NOT NULL
    GROUP BY violation_precinct, county
    QUALIFY row_number() OVER (PARTITION BY violation_precinct ORDER BY count(*) DESC, county) = 1
)
SELECT
    violation_county AS spelling,
    county,
    likely_county,
    sum(count(*)) OVER (PARTITION BY violation_county)::BIGINT AS n,
    count(*) AS support
FROM parsed JOIN precincts USING (violation_precinct)
GROUP BY violation_county, county, likely_county
QUALIFY row_number() OVER (PARTITION BY violation_county ORDER BY support DESC, likely_county) = 1
