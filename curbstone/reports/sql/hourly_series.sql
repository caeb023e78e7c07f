SELECT year, violation_hour, count(summons_number) AS n
FROM prepared
WHERE violation_hour IS NOT NULL
GROUP BY ALL
ORDER BY ALL
