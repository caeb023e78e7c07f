SELECT
    received_on,
    count(*) AS deliveries,
    count(*) FILTER (days IS NULL) AS undated,
    count(*) FILTER (days = 0) AS same_day,
    count(*) FILTER (days > 7) AS late,
    max(days)::INT AS max_lag_days
FROM (SELECT received_at::DATE AS received_on, received_on - issue_day AS days FROM deliveries)
GROUP BY received_on
