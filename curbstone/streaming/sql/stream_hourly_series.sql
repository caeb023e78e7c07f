SELECT issue_day AS issue_date, violation_hour, count(summons_number) AS n
FROM deliveries
WHERE issue_day IS NOT NULL AND violation_hour IS NOT NULL
GROUP BY ALL
