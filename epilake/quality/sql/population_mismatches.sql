-- uses: gold_country_enriched
SELECT
    iso_code, population, population_api, population_diff,
    round(population_diff::HUGEINT * 100000 // nullif(population, 0) / 10) / 100 AS gap_pct
FROM gold_country_enriched
WHERE abs(gap_pct) > 5 OR population = 0 AND population_api <> 0
