-- uses: gold_fact_daily
SELECT
    iso_code, country, date, new_cases, new_cases_7d, new_cases_per_100k, new_deaths, new_deaths_7d,
    new_deaths_per_100k, positive_rate, new_vaccinations, new_vaccinations_7d, new_vaccinations_per_100k
FROM gold_fact_daily
