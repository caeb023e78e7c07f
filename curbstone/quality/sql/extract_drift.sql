WITH
shares AS (
    SELECT
        column_name,
        fiscal_year,
        coalesce('=' || value, 'null') AS label,
        count(*) / sum(count(*)) OVER (PARTITION BY column_name, fiscal_year) AS share
    FROM (SELECT * REPLACE (violation_code::VARCHAR AS violation_code) FROM tickets)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        violation_county, issuing_agency, violation_code, plate_type, registration_state, vehicle_make,
        street_name, violation_description
    ))
    GROUP BY column_name, fiscal_year, value
),
earlier AS (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM shares)
SELECT
    column_name,
    fiscal_year,
    sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance,
    count(*) FILTER (earlier.share IS NULL) AS new_values,
    count(*) FILTER (shares.share IS NULL) AS lost_values
FROM shares FULL JOIN earlier USING (column_name, fiscal_year, label)
WHERE fiscal_year IN (SELECT fiscal_year FROM tickets INTERSECT SELECT fiscal_year + 1 FROM tickets)
GROUP BY ALL
