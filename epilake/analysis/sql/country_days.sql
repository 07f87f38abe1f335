-- uses: silver_cases
SELECT iso_code, date, sum(new_cases)::BIGINT AS daily_cases, sum(new_deaths)::BIGINT AS daily_deaths
FROM silver_cases
GROUP BY ALL
