WITH
daily AS (SELECT issue_day, count(summons_number) AS n FROM prepared GROUP BY ALL),
nearby AS (SELECT holiday, holiday + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS issue_day FROM calendar),
ordinary AS (
    SELECT holiday, count(*) AS days, avg(coalesce(n, 0)) AS usual
    FROM nearby LEFT JOIN daily USING (issue_day)
    WHERE year(issue_day) BETWEEN 2020 AND 2022 AND issue_day NOT IN (SELECT holiday FROM calendar)
    GROUP BY holiday
)
SELECT
    holiday AS public_holiday,
    coalesce(daily.n, 0) AS n,
    coalesce(days, 0)::INT AS ordinary_days,
    usual,
    coalesce(daily.n, 0) / nullif(usual, 0) AS ratio
FROM calendar LEFT JOIN daily ON issue_day = holiday LEFT JOIN ordinary USING (holiday)
WHERE year(holiday) BETWEEN 2020 AND 2022
