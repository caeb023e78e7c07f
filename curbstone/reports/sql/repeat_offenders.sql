WITH
numbered AS (
    SELECT * FROM prepared
    WHERE plate_id IS NOT NULL AND registration_state IS NOT NULL AND summons_number IS NOT NULL
),
top_codes AS (
    SELECT plate_id, registration_state, violation_code AS code
    FROM numbered
    WHERE violation_code IS NOT NULL
    GROUP BY plate_id, registration_state, violation_code
    QUALIFY row_number() OVER (
        PARTITION BY plate_id, registration_state ORDER BY count(DISTINCT summons_number) DESC, violation_code
    ) = 1
)
SELECT
    plate_id,
    registration_state,
    count(DISTINCT summons_number) AS summonses,
    count(DISTINCT issue_day)::INT AS days,
    min(issue_day) AS first_day,
    max(issue_day) AS last_day,
    min(code) AS top_code
FROM numbered LEFT JOIN top_codes USING (plate_id, registration_state)
GROUP BY ALL
HAVING summonses >= 2
