-- uses: gold_latest_vaccinated, gold_country_enriched
WITH points AS (
    SELECT
        iso_code,
        max(people_fully_vaccinated)::DOUBLE * 100 / population AS x,
        sum(total_cases)::DOUBLE * 100 / population AS y
    FROM gold_latest_vaccinated
    WHERE population > 0 AND people_fully_vaccinated IS NOT NULL AND total_cases IS NOT NULL
    GROUP BY iso_code, population
)
SELECT
    region,
    count(*) AS n_countries,
    if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
    if(correlation IS NULL, NULL, regr_slope(y, x)) AS slope
FROM points
JOIN gold_country_enriched USING (iso_code)
WHERE region IS NOT NULL
GROUP BY region
