SELECT
    fiscal_year,
    year + (month >= 7)::INT AS issue_fiscal_year,
    count(*) AS n,
    100 * n / sum(n) OVER (PARTITION BY fiscal_year) AS pct
FROM parsed
GROUP BY fiscal_year, issue_fiscal_year
