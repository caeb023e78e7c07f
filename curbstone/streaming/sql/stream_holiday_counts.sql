SELECT year, holiday AS public_holiday, count(summons_number) AS n
FROM deliveries JOIN calendar ON issue_day = holiday
GROUP BY ALL
