WITH
usage AS (
    SELECT column_name, spelling, count(*) AS tickets
    FROM tickets
    UNPIVOT (spelling FOR column_name IN (registration_state, plate_type, vehicle_body_type, vehicle_make))
    GROUP BY ALL
),
rules AS (
    SELECT
        *,
        row_number() OVER same_spelling = 1 AS in_force,
        first_value(replacement) OVER same_spelling AS first_replacement
    FROM spelling_rules LEFT JOIN usage USING (column_name, spelling)
    WINDOW same_spelling AS (PARTITION BY column_name, spelling ORDER BY rule_id)
)
SELECT
    rule_id,
    column_name,
    spelling,
    replacement,
    CASE
        WHEN spelling IS NULL OR column_name IS NULL
            OR column_name NOT IN ('registration_state', 'plate_type', 'vehicle_body_type', 'vehicle_make')
            THEN 'ignored'
        WHEN NOT in_force THEN if(replacement IS DISTINCT FROM first_replacement, 'overruled', 'repeated')
        WHEN tickets IS NULL THEN 'unused'
        WHEN EXISTS (
            FROM rules AS onward
            WHERE onward.in_force AND onward.column_name = rules.column_name
                AND onward.spelling = rules.replacement AND onward.replacement IS DISTINCT FROM onward.spelling
        ) THEN 'chained'
        ELSE 'applied'
    END AS status,
    if(in_force, coalesce(tickets, 0), 0) AS n
FROM rules
