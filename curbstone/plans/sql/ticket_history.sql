WITH
latest AS (
    SELECT * EXCLUDE (fiscal_year) FROM tickets
    WHERE summons_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY fiscal_year DESC, tickets) = 1
),
records AS (
    SELECT delivery_id, received_at, struct_pack(*COLUMNS(* EXCLUDE (delivery_id, received_at))) AS content
    FROM (FROM latest UNION ALL BY NAME SELECT DISTINCT * FROM ticket_feed WHERE summons_number IS NOT NULL)
),
openings AS (
    FROM records
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY content.summons_number ORDER BY received_at NULLS FIRST, delivery_id)
)
SELECT
    content.*,
    (row_number() OVER in_order)::INT AS version,
    delivery_id,
    received_at AS valid_from,
    lead(received_at) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY content.summons_number ORDER BY received_at NULLS FIRST, delivery_id)
