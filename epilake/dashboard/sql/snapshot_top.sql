-- uses: country_profiles, covered_codes
SELECT
    region_filter,
    row_number() OVER (
        PARTITION BY region_filter
        ORDER BY total_cases DESC, iso_code, country, total_deaths,
            vaccinated_coverage_pct, fully_vaccinated_coverage_pct, booster_coverage_pct
    )::INTEGER AS rank_no,
    country, iso_code, total_cases, total_deaths, mortality_rate_pct,
    vaccinated_coverage_pct, fully_vaccinated_coverage_pct, booster_coverage_pct
FROM country_profiles
JOIN covered_codes USING (iso_code)
QUALIFY rank_no <= 50
