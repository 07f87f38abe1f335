-- uses: whole_revised_fact
SELECT
    iso_code, date, country, population, new_cases, total_cases, new_deaths, total_deaths,
    new_cases_7d, new_deaths_7d, new_tests_7d, new_vaccinations_7d, new_cases_per_100k, new_deaths_per_100k
FROM whole_revised_fact
