-- uses: gold_latest_vaccinated, americas_cohort
SELECT
    country,
    iso_code,
    if(country IS NULL, NULL, min(iso_code) OVER (PARTITION BY country)) AS resolved_code,
    EXISTS (
        FROM gold_latest_vaccinated AS latest
        WHERE latest.iso_code = pairs.iso_code AND latest.country IS NOT DISTINCT FROM pairs.country
    ) AS in_snapshot,
    iso_code IN (FROM americas_cohort) AS in_cohort
FROM (SELECT DISTINCT country, iso_code FROM silver_cases) AS pairs
