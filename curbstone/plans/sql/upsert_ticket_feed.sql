WITH winners AS (
    SELECT * FROM ticket_feed
    WHERE summons_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT * EXCLUDE (fiscal_year), NULL::BIGINT AS delivery_id, 'kept' AS status
FROM tickets ANTI JOIN winners USING (summons_number)
UNION ALL BY NAME
SELECT
    * EXCLUDE (received_at),
    if(summons_number IN (SELECT summons_number FROM tickets), 'updated', 'inserted') AS status
FROM winners
