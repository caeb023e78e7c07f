SELECT
    year,
    count(*) AS total,
    count(*) FILTER (
        regexp_full_match(digits, '[0-9]{4}[0-5][0-9]{3}')
        AND try_cast(digits[1:4] || '-01-' || digits[7:8] AS DATE) < issue_day
    ) AS expired,
    100 * expired / total AS pct_expired,
    count(*) FILTER (expiry < issue_day) AS corrected
FROM (SELECT *, vehicle_expiration_date::VARCHAR AS digits FROM prepared)
GROUP BY year
