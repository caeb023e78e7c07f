WITH
current_year AS (
    SELECT
        year,
        violation_code,
        count(*) AS tickets,
        row_number() OVER (PARTITION BY year ORDER BY tickets DESC, violation_code)::INT AS place
    FROM prepared
    WHERE violation_code IS NOT NULL
    GROUP BY year, violation_code
),
year_before AS (SELECT * REPLACE (year + 1 AS year) FROM current_year)
SELECT
    year,
    violation_code,
    coalesce(current_year.tickets, 0) AS n,
    coalesce(year_before.tickets, 0) AS previous_n,
    100 * (n - previous_n) / year_before.tickets AS pct_change,
    current_year.place AS rank,
    year_before.place AS previous_rank
FROM current_year FULL JOIN year_before USING (year, violation_code)
WHERE year IN (2021, 2022)
