SELECT street_name, violation_code, count(*) AS n
FROM prepared
GROUP BY ALL
