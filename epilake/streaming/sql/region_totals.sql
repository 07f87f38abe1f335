-- uses: silver_cases, gold_country_enriched
SELECT
    region, date, count(*) AS n_rows,
    coalesce(sum(new_cases), 0)::BIGINT AS daily_cases, coalesce(sum(new_deaths), 0)::BIGINT AS daily_deaths
FROM silver_cases
LEFT JOIN gold_country_enriched USING (iso_code)
GROUP BY ALL
