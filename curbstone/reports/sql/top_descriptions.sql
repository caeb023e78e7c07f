SELECT
    violation_description,
    count(summons_number) AS n,
    row_number() OVER (ORDER BY n DESC, violation_description NULLS LAST)::INT AS rank
FROM tickets
WHERE fiscal_year = 2023 AND violation_description IS NOT NULL
GROUP BY violation_description
QUALIFY rank <= 10
