SELECT
    column_name,
    category,
    count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS category_index
FROM (SELECT * REPLACE (law_section::VARCHAR AS law_section) FROM tickets)
UNPIVOT (category FOR column_name IN (
    law_section, plate_id, violation_time, sub_division, plate_type, registration_state, vehicle_body_type,
    vehicle_make, issuing_agency, violation_county, street_name
))
GROUP BY column_name, category
