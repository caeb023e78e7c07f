SELECT
    file_name,
    fiscal_year,
    count(*) AS n,
    count(DISTINCT summons_number) AS summonses,
    min(issued::DATE) FILTER (year(issued) > 0) AS first_day,
    max(issued::DATE) FILTER (year(issued) > 0) AS last_day
FROM (
    SELECT *, try_strptime(regexp_extract(issue_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS issued
    FROM loaded
)
GROUP BY ALL
