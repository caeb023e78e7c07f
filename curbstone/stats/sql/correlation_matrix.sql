WITH
names AS (
    SELECT [
        'summons_number', 'plate_id', 'registration_state', 'plate_type', 'violation_code',
        'vehicle_body_type', 'vehicle_make', 'issuing_agency', 'street_code1', 'street_code2',
        'street_code3', 'vehicle_expiration_date', 'violation_precinct', 'issuer_precinct',
        'issuer_code', 'violation_time', 'violation_county', 'street_name', 'law_section',
        'sub_division', 'vehicle_year', 'feet_from_curb', 'month', 'year'
    ] AS names
),
cells AS (
    SELECT i, unnest(range(1, len(names) + 1)) AS j, names
    FROM (SELECT unnest(range(1, len(names) + 1)) AS i, names FROM names)
),
-- Moving the features to a common origin keeps corr precise on eleven-digit summons numbers.
shifted AS (
    SELECT [features[k] - origin[k] FOR k IN range(1, len(features) + 1)] AS features
    FROM (SELECT features, (SELECT min(features) FROM encoded) AS origin FROM encoded)
),
coefficients AS (
    SELECT i, j, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS corr, count(*) AS n
    FROM (
        SELECT i, a, generate_subscripts(features, 1) AS j, unnest(features) AS b
        FROM (SELECT generate_subscripts(features, 1) AS i, unnest(features) AS a, features FROM shifted)
    )
    GROUP BY i, j
)
SELECT names[i] AS feature_a, names[j] AS feature_b, corr, coalesce(n, 0) AS n
FROM cells LEFT JOIN coefficients USING (i, j)
