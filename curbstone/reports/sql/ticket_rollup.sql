SELECT
    (3 - grouping(year) - grouping(county) - grouping(issuing_agency))::INT AS level,
    year,
    county,
    issuing_agency,
    count(*) AS n,
    count(DISTINCT summons_number) AS summonses,
    count(*) FILTER (expiry < issue_day) AS expired
FROM prepared
GROUP BY ROLLUP (year, county, issuing_agency)
HAVING n > 0
