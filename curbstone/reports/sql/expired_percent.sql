SELECT
    year,
    count(*) AS total,
    count(*) FILTER (expiry < issue_day) AS expired,
    100 * expired / total AS pct_expired
FROM prepared
GROUP BY year
