WITH versions AS (
    SELECT DISTINCT summons_number, fiscal_year, struct_pack(*COLUMNS(* EXCLUDE (fiscal_year))) AS content
    FROM tickets
)
SELECT
    a.fiscal_year AS year_a,
    b.fiscal_year AS year_b,
    count(DISTINCT summons_number) AS shared,
    count(DISTINCT summons_number) FILTER (a.content IS DISTINCT FROM b.content) AS changed
FROM versions AS a JOIN versions AS b USING (summons_number)
WHERE a.fiscal_year < b.fiscal_year
GROUP BY ALL
