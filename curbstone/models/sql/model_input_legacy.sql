WITH labelled AS (
    SELECT
        summons_number, day_of_week, violation_hour, issuer_precinct, issuing_agency, violation_code,
        legacy_county AS violation_county,
        count(*) OVER (PARTITION BY legacy_county) AS class_size
    FROM prepared JOIN legacy_counties ON violation_county = spelling
    WHERE violation_hour IS NOT NULL AND issuer_precinct IS NOT NULL
        AND issuing_agency IS NOT NULL AND violation_code IS NOT NULL
)
SELECT * EXCLUDE (class_size), (dense_rank() OVER (ORDER BY class_size DESC, violation_county) - 1)::INT AS target
FROM labelled
