SELECT
    county,
    isodow(issue_day)::INT AS day_index,
    violation_hour,
    count(*) AS n,
    100 * n / sum(n) OVER (PARTITION BY county) AS pct
FROM prepared
WHERE county IS NOT NULL AND violation_hour IS NOT NULL
GROUP BY county, day_index, violation_hour
