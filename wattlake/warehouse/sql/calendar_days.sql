-- Every day of the years with data and since 2019. Easter follows the anonymous Gregorian algorithm.
WITH days AS (
    SELECT unnest(generate_series(
               make_date(least(2019, year(timezone('UTC', min(ts)))), 1, 1),
               make_date(year(timezone('UTC', max(ts))), 12, 31),
               INTERVAL 1 DAY))::DATE AS day
    FROM market_observations
), computus AS (
    SELECT day, year(day) AS y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + (h + l - 7 * ((a + 11 * h + 22 * l) // 451))::INT AS easter
    FROM days
)
SELECT day, y::INT AS year, month(day)::INT AS month, isodow(day)::INT AS weekday,
       CASE WHEN month(day) IN (12, 1, 2) THEN 'winter' WHEN month(day) <= 5 THEN 'spring'
            WHEN month(day) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       strftime(day, '%m-%d') IN ('01-01', '05-01', '10-03', '12-25', '12-26')
           OR day - easter IN (-2, 1, 39, 50) AS is_holiday,
       isodow(day) <= 5 AND NOT is_holiday AS is_working_day
FROM computus
