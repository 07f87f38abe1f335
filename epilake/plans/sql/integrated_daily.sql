-- uses: parse_date_formats, scrub_numbers, silver_policies
WITH days AS (
    SELECT DISTINCT raw_date AS date, date AS day
    FROM parse_date_formats AS parsed
    WHERE parsed.date BETWEEN DATE '1900-01-01' AND DATE '2100-12-31'
), cases AS (
    SELECT upper(trim(iso_code, ' ')) AS iso_code, day, total_cases, new_cases, total_deaths, new_deaths
    FROM cases_dataset LEFT JOIN days USING (date)
), vaccination AS (
    SELECT upper(trim(iso_code, ' ')) AS iso_code, day, people_vaccinated, people_fully_vaccinated, total_boosters
    FROM vaccination_dataset JOIN days USING (date)
), hospital AS (
    SELECT upper(trim(iso_code, ' ')) AS iso_code, day, icu_patients, hosp_patients, weekly_icu_admissions
    FROM hospital_dataset JOIN days USING (date)
), tests AS (
    SELECT upper(trim(iso_code, ' ')) AS iso_code, day, total_tests, new_tests, new_tests_smoothed, positive_rate
    FROM tests_dataset JOIN days USING (date)
), policies AS (
    SELECT iso_code, date AS day, max(stringency_index) AS stringency_index FROM silver_policies GROUP BY ALL
), numbers AS (
    SELECT raw_density AS written, population_density AS number FROM scrub_numbers
    UNION SELECT raw_gdp, gdp_per_capita FROM scrub_numbers
), scrubbed AS (
    SELECT
        upper(trim(iso_code, ' ')) AS iso_code, population, density.number AS population_density, median_age,
        gdp.number AS gdp_per_capita, life_expectancy
    FROM country_dataset AS raw
    LEFT JOIN numbers AS density ON density.written = raw.population_density
    LEFT JOIN numbers AS gdp ON gdp.written = raw.gdp_per_capita
), countries AS (
    SELECT *
    FROM (
        SELECT iso_code, if(isfinite(COLUMNS(* EXCLUDE iso_code)), COLUMNS(* EXCLUDE iso_code), NULL) FROM scrubbed
    )
    QUALIFY row_number() OVER (
        PARTITION BY iso_code
        ORDER BY
            list_count([population, population_density, median_age, gdp_per_capita, life_expectancy]) DESC,
            population, population_density, median_age, gdp_per_capita, life_expectancy
    ) = 1
), joined AS (
    SELECT *
    FROM cases
    LEFT JOIN countries USING (iso_code)
    LEFT JOIN vaccination USING (iso_code, day)
    LEFT JOIN hospital USING (iso_code, day)
    LEFT JOIN tests USING (iso_code, day)
    LEFT JOIN policies USING (iso_code, day)
)
SELECT
    iso_code,
    day AS date,
    if(isfinite(COLUMNS(* EXCLUDE (iso_code, day))), COLUMNS(* EXCLUDE (iso_code, day)), NULL)
FROM joined
