WITH
days AS (
    SELECT county, unnest(range(DATE '2020-01-01', DATE '2023-01-01', INTERVAL 1 DAY))::DATE AS issue_day
    FROM (SELECT DISTINCT county FROM prepared WHERE county IS NOT NULL)
),
counts AS (
    SELECT county, issue_day, count(year) AS n
    FROM days LEFT JOIN prepared USING (county, issue_day)
    GROUP BY ALL
)
SELECT
    county,
    issue_day AS issue_date,
    n,
    avg(n) OVER (PARTITION BY county ORDER BY issue_day ROWS 6 PRECEDING) AS avg_7d,
    sum(n) OVER (PARTITION BY county, year(issue_day) ORDER BY issue_day)::BIGINT AS year_to_date
FROM counts
