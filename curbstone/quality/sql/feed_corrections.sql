WITH
stored AS (
    SELECT COLUMNS(* EXCLUDE (fiscal_year, content))::VARCHAR
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (fiscal_year))) AS content FROM tickets)
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY fiscal_year DESC, content) = 1
),
delivered AS (
    SELECT COLUMNS(* EXCLUDE (delivery_id, received_at))::VARCHAR
    FROM ticket_feed
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY received_at DESC, delivery_id DESC) = 1
),
old_values AS (
    FROM stored UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (summons_number))))
),
new_values AS (
    FROM delivered UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (summons_number))))
)
SELECT
    column_name,
    count(*) AS corrections,
    count(new_value) FILTER (old_value IS NULL) AS filled,
    count(old_value) FILTER (new_value IS NULL) AS cleared,
    count(*) FILTER (old_value <> new_value) AS changed
FROM old_values JOIN new_values USING (summons_number, column_name)
GROUP BY column_name
