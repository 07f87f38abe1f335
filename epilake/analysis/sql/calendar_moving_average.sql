-- uses: country_days
SELECT
    iso_code, date, daily_cases,
    count(daily_cases) OVER this_week::INTEGER AS days_reported,
    avg(daily_cases) OVER this_week AS avg_7d,
    CASE WHEN sum(daily_cases) OVER week_before > 0
        THEN sum(daily_cases) OVER this_week / sum(daily_cases) OVER week_before END AS week_growth
FROM country_days
WINDOW
    this_week AS (PARTITION BY iso_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    week_before AS (
        PARTITION BY iso_code ORDER BY date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
