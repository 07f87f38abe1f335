-- uses: gold_latest_vaccinated, american_subregions
WITH pairs AS (
    SELECT subregion, iso_code, population, new_cases, new_deaths, coverage
    FROM gold_fact_daily
    JOIN (SELECT iso_code, round(fully_vaccinated_coverage_pct * 1000)::HUGEINT AS coverage FROM gold_latest_vaccinated)
        USING (iso_code)
    JOIN american_subregions USING (iso_code)
)
SELECT
    subregion,
    round(sum(coverage) // nullif(count(coverage), 0) / 10) / 100 AS vax_full_pct_avg,
    round(coalesce(sum(new_cases), 0) * 100000000 * count(population) // nullif(sum(population), 0) / 10) / 100
        AS cases_per_100k_total,
    round(coalesce(sum(new_deaths), 0) * 100000000 * count(population) // nullif(sum(population), 0) / 10) / 100
        AS deaths_per_100k_total,
    count(DISTINCT iso_code) AS n_countries
FROM pairs
GROUP BY subregion
