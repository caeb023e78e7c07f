SELECT year, issue_day AS public_holiday, count(summons_number) AS n
FROM prepared
WHERE (year >= 2021 AND strftime(issue_day, '%m-%d') IN ('01-01', '07-04', '12-25'))
    OR issue_day IN ('2021-09-02', '2021-11-28', '2022-09-05', '2022-11-24')
GROUP BY ALL
ORDER BY public_holiday
