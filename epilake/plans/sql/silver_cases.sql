SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    try_cast(date AS DATE) AS date,
    upper(trim(continent, ' ')) AS continent,
    upper(trim(location, ' ')) AS country,
    try_cast(round(total_cases) AS BIGINT) AS total_cases,
    try_cast(round(new_cases) AS BIGINT) AS new_cases,
    try_cast(round(total_deaths) AS BIGINT) AS total_deaths,
    try_cast(round(new_deaths) AS BIGINT) AS new_deaths,
    if(isfinite(total_cases_per_million), total_cases_per_million, NULL) AS total_cases_pm,
    if(isfinite(total_deaths_per_million), total_deaths_per_million, NULL) AS total_deaths_pm
FROM cases_dataset AS raw
WHERE upper(raw.iso_code) NOT LIKE 'OWID_%'
  AND raw.date SIMILAR TO '\d{4}-\d\d-\d\d'
  AND try_cast(raw.date AS DATE) >= DATE '0001-01-01'
