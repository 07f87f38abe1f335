-- uses: silver_vaccination
SELECT iso_code, date AS observed_on, max(people_fully_vaccinated) AS people_fully_vaccinated
FROM silver_vaccination
WHERE people_fully_vaccinated IS NOT NULL AND date BETWEEN '2019-01-01' AND '2024-12-31'
GROUP BY ALL
