SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    try_cast(date AS DATE) AS date,
    try_cast(round(total_vaccinations) AS BIGINT) AS total_vaccinations,
    try_cast(round(people_vaccinated) AS BIGINT) AS people_vaccinated,
    try_cast(round(people_fully_vaccinated) AS BIGINT) AS people_fully_vaccinated,
    try_cast(round(total_boosters) AS BIGINT) AS total_boosters,
    try_cast(round(new_vaccinations) AS BIGINT) AS new_vaccinations
FROM vaccination_dataset AS raw
WHERE upper(raw.iso_code) NOT LIKE 'OWID_%'
  AND raw.date SIMILAR TO '\d{4}-\d\d-\d\d'
  AND try_cast(raw.date AS DATE) >= DATE '0001-01-01'
