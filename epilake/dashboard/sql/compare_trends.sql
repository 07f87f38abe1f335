-- uses: gold_trend
SELECT country, date, new_cases_7d, new_deaths_7d, new_vaccinations_7d
FROM gold_trend
WHERE iso_code IN (
    SELECT min(iso_code)
    FROM gold_trend
    WHERE country IN ((SELECT min(country) FROM gold_trend), 'BRAZIL', 'CHILE', 'UNITED STATES')
    GROUP BY country
)
