SELECT *, 100 * n / sum(n) OVER (PARTITION BY year) AS pct
FROM (
    SELECT
        year, registration_state,
        count(*) AS n,
        row_number() OVER (PARTITION BY year ORDER BY n DESC, registration_state NULLS LAST)::INT AS rank
    FROM prepared
    GROUP BY year, registration_state
    QUALIFY rank <= 10
)
