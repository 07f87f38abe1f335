-- uses: gold_latest_vaccinated, gold_country_enriched
SELECT
    country, iso_code, total_cases, total_deaths,
    round(total_deaths::HUGEINT * 100000 // nullif(total_cases, 0) / 10) / 100 AS mortality_rate_pct,
    vaccinated_coverage_pct, fully_vaccinated_coverage_pct, booster_coverage_pct,
    country_api_name, official_name, region, subregion, capital, area_km2, population_api
FROM gold_latest_vaccinated
LEFT JOIN gold_country_enriched USING (iso_code)
