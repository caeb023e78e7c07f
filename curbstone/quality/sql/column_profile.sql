WITH counts AS (
    SELECT fiscal_year, column_name, value, count(*) AS tickets
    FROM (SELECT fiscal_year, COLUMNS(* EXCLUDE (fiscal_year))::VARCHAR FROM tickets)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (fiscal_year))))
    GROUP BY ALL
)
SELECT
    fiscal_year,
    column_name,
    sum(tickets)::BIGINT AS n,
    coalesce(max(tickets) FILTER (value IS NULL), 0) AS null_n,
    count(value) AS distinct_n,
    first(value ORDER BY tickets DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(tickets) FILTER (value IS NOT NULL), 0) AS top_n
FROM counts
GROUP BY ALL
