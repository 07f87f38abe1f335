-- uses: country_days, dedupe_country_dim
WITH calendar AS (
    SELECT iso_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM country_days
    WHERE date BETWEEN '2019-01-01' AND '2024-12-31'
    GROUP BY iso_code
), rated AS (
    SELECT
        iso_code, date, coalesce(daily_cases, 0) AS cases,
        sum(cases) OVER (PARTITION BY iso_code ORDER BY date ROWS 6 PRECEDING) AS weekly,
        weekly * 100000 >= population::HUGEINT * 50 AS is_high
    FROM calendar
    JOIN dedupe_country_dim USING (iso_code)
    LEFT JOIN country_days USING (iso_code, date)
    WHERE population > 0
), runs AS (
    SELECT *, count(*) FILTER (NOT is_high) OVER (PARTITION BY iso_code ORDER BY date) AS low_days_before FROM rated
)
SELECT
    iso_code, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS n_days,
    first(date ORDER BY weekly DESC, date) AS peak_date, max(weekly)::BIGINT AS peak_weekly_cases,
    sum(cases)::BIGINT AS wave_cases
FROM runs
WHERE is_high
GROUP BY iso_code, low_days_before
HAVING count(*) >= 14
