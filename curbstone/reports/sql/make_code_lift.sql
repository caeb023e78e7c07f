SELECT
    vehicle_make,
    violation_code,
    count(*) AS n,
    sum(n) OVER (PARTITION BY vehicle_make) * sum(n) OVER (PARTITION BY violation_code)
        / sum(n) OVER () AS expected,
    n / expected AS lift
FROM prepared
WHERE vehicle_make IS NOT NULL AND violation_code IS NOT NULL
GROUP BY vehicle_make, violation_code
