-- uses: country_days
WITH lagged AS (
    SELECT iso_code, date, daily_cases AS x, unnest(range(29))::INTEGER AS lag_days FROM country_days
)
SELECT
    lagged.iso_code, lag_days, count(*) AS n_pairs,
    if(min(x) < max(x) AND min(daily_deaths) < max(daily_deaths), corr(x, daily_deaths), NULL) AS correlation
FROM lagged
JOIN country_days AS later ON later.iso_code = lagged.iso_code AND later.date = lagged.date + lag_days
WHERE x IS NOT NULL AND daily_deaths IS NOT NULL
GROUP BY lagged.iso_code, lag_days
HAVING count(*) >= 30
