WITH
download AS (SELECT fiscal_year, summons_number FROM loaded WHERE fiscal_year = 2023),
refreshed AS (
    SELECT fiscal_year, summons_number FROM tickets ANTI JOIN download USING (fiscal_year)
    UNION ALL
    SELECT * FROM download
)
SELECT
    fiscal_year,
    count(*) AS n,
    count(DISTINCT summons_number) AS summonses,
    min(summons_number) AS min_summons,
    max(summons_number) AS max_summons
FROM refreshed
GROUP BY fiscal_year
