SELECT year, month, count(summons_number) AS n
FROM prepared
GROUP BY ALL
ORDER BY ALL
