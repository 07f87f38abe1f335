-- uses: dedupe_country_dim, dedupe_country_meta
SELECT
    iso_code, population, country_name AS country_api_name, official_name, region, subregion, capital, area_km2,
    population_api, population_api - population AS population_diff
FROM dedupe_country_dim
LEFT JOIN dedupe_country_meta USING (iso_code)
