-- uses: silver_cases, gold_country_enriched
WITH weeks AS (
    SELECT
        iso_code, date_trunc('week', date)::DATE AS week_start,
        coalesce(sum(new_cases), 0) AS cases, coalesce(sum(new_deaths), 0) AS deaths
    FROM silver_cases
    GROUP BY ALL
)
SELECT
    week_start,
    CASE grouping(region, subregion) WHEN 0 THEN 'subregion' WHEN 1 THEN 'region' ELSE 'world' END AS area_level,
    region, subregion, count(*) AS n_countries, sum(population)::BIGINT AS population,
    sum(cases)::BIGINT AS new_cases, sum(deaths)::BIGINT AS new_deaths,
    round(sum(cases) * 100000000 // sum(population) / 10) / 100 AS cases_per_100k,
    round(sum(deaths) * 100000000 // sum(population) / 10) / 100 AS deaths_per_100k
FROM weeks
JOIN gold_country_enriched USING (iso_code)
WHERE population > 0
GROUP BY week_start, ROLLUP (region, subregion)
