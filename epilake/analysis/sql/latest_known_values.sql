-- uses: silver_cases, silver_tests, silver_hospital, silver_vaccination
WITH reports AS (
    UNPIVOT (
        FROM silver_cases
        UNION ALL BY NAME FROM silver_tests
        UNION ALL BY NAME FROM silver_hospital
        UNION ALL BY NAME FROM silver_vaccination
    )
    ON total_cases, total_deaths, total_tests, hosp_patients, icu_patients,
        people_vaccinated, people_fully_vaccinated, total_boosters
    INTO NAME measure VALUE figure
)
SELECT
    iso_code, measure, max(date) AS last_date, first(figure ORDER BY date DESC, figure DESC) AS latest_value,
    (max(max(date)) OVER (PARTITION BY measure) - max(date))::INTEGER AS days_stale
FROM reports
GROUP BY iso_code, measure
