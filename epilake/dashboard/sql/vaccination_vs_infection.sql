-- uses: gold_latest_vaccinated, american_subregions
SELECT
    country,
    round(total_cases::HUGEINT * 100000 // nullif(population, 0) / 10) / 100 AS infection_rate_pct,
    fully_vaccinated_coverage_pct, subregion, population
FROM gold_latest_vaccinated
JOIN american_subregions USING (iso_code)
WHERE COLUMNS(['fully_vaccinated_coverage_pct', 'total_cases', 'population']) IS NOT NULL
