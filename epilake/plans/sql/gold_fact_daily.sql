-- uses: silver_cases, silver_tests, silver_hospital, silver_vaccination, dedupe_country_dim
-- Here and elsewhere, a ratio is cut to whole thousandths by integer division before it is rounded to hundredths.
SELECT
    iso_code, date, country, continent, population,
    new_cases, total_cases, new_deaths, total_deaths,
    new_tests, new_tests_per_thousand, new_tests_smoothed, positive_rate,
    icu_patients, icu_patients_per_million, hosp_patients, hosp_patients_per_million,
    weekly_icu_admissions, weekly_hosp_admissions,
    new_vaccinations, total_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters,
    (sum(new_cases) OVER recent)::BIGINT AS new_cases_7d,
    (sum(new_deaths) OVER recent)::BIGINT AS new_deaths_7d,
    (sum(new_tests) OVER recent)::BIGINT AS new_tests_7d,
    (sum(new_vaccinations) OVER recent)::BIGINT AS new_vaccinations_7d,
    round(new_cases::HUGEINT * 100000000 // nullif(population, 0) / 10) / 100 AS new_cases_per_100k,
    round(new_deaths::HUGEINT * 100000000 // nullif(population, 0) / 10) / 100 AS new_deaths_per_100k,
    round(new_vaccinations::HUGEINT * 100000000 // nullif(population, 0) / 10) / 100 AS new_vaccinations_per_100k,
    round(people_vaccinated::HUGEINT * 100000 // nullif(population, 0) / 10) / 100 AS vaccinated_coverage_pct,
    round(people_fully_vaccinated::HUGEINT * 100000 // nullif(population, 0) / 10) / 100
        AS fully_vaccinated_coverage_pct,
    round(total_boosters::HUGEINT * 100000 // nullif(population, 0) / 10) / 100 AS booster_coverage_pct
FROM silver_cases
LEFT JOIN silver_tests USING (iso_code, date)
LEFT JOIN silver_hospital USING (iso_code, date)
LEFT JOIN silver_vaccination USING (iso_code, date)
LEFT JOIN dedupe_country_dim USING (iso_code)
WINDOW recent AS (
    PARTITION BY iso_code
    ORDER BY
        date, country, continent, population, new_cases, total_cases, new_deaths, total_deaths,
        new_tests, new_tests_per_thousand, new_tests_smoothed, positive_rate,
        icu_patients, icu_patients_per_million, hosp_patients, hosp_patients_per_million,
        weekly_icu_admissions, weekly_hosp_admissions,
        new_vaccinations, total_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters
    ROWS 6 PRECEDING
)
