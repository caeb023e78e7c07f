WITH
numbers AS (
    SELECT row_number() OVER () AS ticket, [
        month, year, summons_number, violation_code, street_code1, street_code2, street_code3,
        vehicle_expiration_date, violation_precinct, issuer_precinct, issuer_code, vehicle_year,
        feet_from_curb
    ] AS numbers
    FROM parsed
    WHERE list_count(numbers) = 13
),
ranks AS (
    SELECT
        ticket,
        i,
        rank() OVER (PARTITION BY i ORDER BY value) + (count(*) OVER (PARTITION BY i, value) - 1) / 2 AS mean_rank
    FROM (SELECT ticket, generate_subscripts(numbers, 1) AS i, unnest(numbers) AS value FROM numbers)
),
ranked AS (SELECT list(mean_rank ORDER BY i) AS features FROM ranks GROUP BY ticket),
names AS (
    SELECT [
        'month', 'year', 'summons_number', 'violation_code', 'street_code1', 'street_code2',
        'street_code3', 'vehicle_expiration_date', 'violation_precinct', 'issuer_precinct',
        'issuer_code', 'vehicle_year', 'feet_from_curb'
    ] AS names
),
cells AS (
    SELECT i, unnest(range(1, len(names) + 1)) AS j, names
    FROM (SELECT unnest(range(1, len(names) + 1)) AS i, names FROM names)
),
coefficients AS (
    SELECT i, j, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS corr, count(*) AS n
    FROM (
        SELECT i, a, generate_subscripts(features, 1) AS j, unnest(features) AS b
        FROM (SELECT generate_subscripts(features, 1) AS i, unnest(features) AS a, features FROM ranked)
    )
    GROUP BY i, j
)
SELECT names[i] AS feature_a, names[j] AS feature_b, corr, coalesce(n, 0) AS n
FROM cells LEFT JOIN coefficients USING (i, j)
