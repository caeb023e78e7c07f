WITH fates AS (
    SELECT
        fiscal_year,
        CASE
            WHEN issue_day IS NULL THEN 'no_date'
            WHEN year NOT BETWEEN 2020 AND 2022 THEN 'other_year'
            WHEN county IS NULL THEN 'bad_county'
            WHEN violation_hour IS NULL THEN 'no_hour'
            WHEN issuer_precinct IS NULL OR issuing_agency IS NULL OR violation_code IS NULL THEN 'incomplete'
            ELSE 'kept'
        END AS fate
    FROM parsed
)
SELECT
    fiscal_year,
    count(*) AS n,
    count(*) FILTER (fate = 'no_date') AS no_date,
    count(*) FILTER (fate = 'other_year') AS other_year,
    count(*) FILTER (fate = 'bad_county') AS bad_county,
    count(*) FILTER (fate = 'no_hour') AS no_hour,
    count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'kept') AS kept
FROM fates
GROUP BY fiscal_year
