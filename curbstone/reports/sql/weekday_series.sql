SELECT year, day_of_week, isodow(issue_day)::INT AS day_index, count(*) AS n
FROM prepared
GROUP BY ALL
ORDER BY year, day_index
