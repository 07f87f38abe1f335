-- uses: silver_dim_country
SELECT *
FROM silver_dim_country
QUALIFY row_number() OVER (
    PARTITION BY iso_code
    ORDER BY
        list_count([population, median_age, hospital_beds_per_thousand, life_expectancy, gdp_per_capita,
                    diabetes_prevalence, hdi]) DESC,
        population, median_age, hospital_beds_per_thousand, life_expectancy, gdp_per_capita, diabetes_prevalence, hdi
) = 1
