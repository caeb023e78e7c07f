WITH standing AS (
    SELECT * FROM deliveries
    WHERE summons_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT
    year,
    month,
    count(*) AS total,
    count(*) FILTER (expiry < issue_day) AS expired,
    100 * expired / total AS pct_expired
FROM standing
WHERE issue_day IS NOT NULL
GROUP BY year, month
