WITH
cells AS (
    SELECT column_a, column_b, a, b, count(*) FILTER (a IS NOT NULL AND b IS NOT NULL) AS n
    FROM (
        SELECT column_a, a, unnest(names) AS column_b, unnest(texts) AS b
        FROM (SELECT unnest(names) AS column_a, unnest(texts) AS a, * FROM (
            SELECT texts, [
                'issuing_agency', 'plate_type', 'registration_state', 'street_name', 'vehicle_body_type',
                'vehicle_make', 'violation_code', 'violation_county'
            ] AS names
            FROM (
                SELECT [
                    issuing_agency, plate_type, registration_state, street_name, vehicle_body_type,
                    vehicle_make, violation_code::VARCHAR, violation_county
                ] AS texts
                FROM prepared
                -- A row without values makes every pair appear, also if there are no tickets.
                UNION ALL SELECT []
            )
        ))
    )
    WHERE column_a < column_b
    GROUP BY ALL
),
margins AS (
    SELECT
        *,
        sum(n) OVER (PARTITION BY column_a, column_b, a) AS n_a,
        sum(n) OVER (PARTITION BY column_a, column_b, b) AS n_b
    FROM cells
),
pairs AS (
    SELECT
        column_a,
        column_b,
        sum(n)::BIGINT AS total,
        count(DISTINCT a) FILTER (n > 0) AS levels_a,
        count(DISTINCT b) FILTER (n > 0) AS levels_b,
        least(levels_a, levels_b) - 1 AS degrees,
        CASE WHEN degrees > 0 THEN greatest(sum(n * n / (n_a * n_b)) FILTER (n > 0) - 1, 0) END AS phi_square
    FROM margins
    GROUP BY column_a, column_b
)
SELECT
    column_a,
    column_b,
    total AS n,
    levels_a,
    levels_b,
    total * phi_square AS chi_square,
    sqrt(phi_square / degrees) AS cramers_v
FROM pairs
