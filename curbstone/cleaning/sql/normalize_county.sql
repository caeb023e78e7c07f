SELECT
    violation_county AS spelling,
    county,
    CASE WHEN county IS NULL THEN 'dropped' WHEN county = spelling THEN 'unchanged' ELSE 'rewritten' END
        AS outcome,
    count(*) AS n
FROM prepared
GROUP BY violation_county, county
