SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    try_cast(round(population) AS BIGINT) AS population,
    if(isfinite(median_age), median_age, NULL) AS median_age,
    if(isfinite(hospital_beds_per_thousand), hospital_beds_per_thousand, NULL) AS hospital_beds_per_thousand,
    if(isfinite(life_expectancy), life_expectancy, NULL) AS life_expectancy,
    CASE
        WHEN gdp_per_capita SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
         AND isfinite(try_cast(gdp_per_capita AS DOUBLE))
        THEN try_cast(gdp_per_capita AS DOUBLE)
    END AS gdp_per_capita,
    if(isfinite(diabetes_prevalence), diabetes_prevalence, NULL) AS diabetes_prevalence,
    if(isfinite(human_development_index), human_development_index, NULL) AS hdi
FROM country_dataset AS raw
WHERE raw.iso_code IS NOT NULL
