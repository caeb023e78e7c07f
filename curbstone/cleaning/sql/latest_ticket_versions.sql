SELECT
    * EXCLUDE (content),
    count(*) OVER summons AS copies,
    count(DISTINCT content) OVER summons AS versions
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (fiscal_year))) AS content FROM tickets)
WHERE summons_number IS NOT NULL
WINDOW summons AS (PARTITION BY summons_number)
QUALIFY row_number() OVER (summons ORDER BY fiscal_year DESC, content) = 1
