WITH rules AS (
    SELECT * FROM spelling_rules
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY column_name, spelling)
)
SELECT
    summons_number,
    fiscal_year,
    if(state.rule_id IS NULL, registration_state, state.replacement) AS registration_state,
    if(plate.rule_id IS NULL, plate_type, plate.replacement) AS plate_type,
    if(body.rule_id IS NULL, vehicle_body_type, body.replacement) AS vehicle_body_type,
    if(make.rule_id IS NULL, vehicle_make, make.replacement) AS vehicle_make,
    list_count([state.rule_id, plate.rule_id, body.rule_id, make.rule_id])::INT AS rewrites
FROM tickets
LEFT JOIN rules AS state ON state.column_name = 'registration_state' AND state.spelling = registration_state
LEFT JOIN rules AS plate ON plate.column_name = 'plate_type' AND plate.spelling = plate_type
LEFT JOIN rules AS body ON body.column_name = 'vehicle_body_type' AND body.spelling = vehicle_body_type
LEFT JOIN rules AS make ON make.column_name = 'vehicle_make' AND make.spelling = vehicle_make
