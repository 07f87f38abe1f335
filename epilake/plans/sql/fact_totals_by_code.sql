-- uses: gold_fact_daily, gold_country_enriched
SELECT
    iso_code, region, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(new_cases), 0)::BIGINT AS cases_total, coalesce(sum(new_vaccinations), 0)::BIGINT AS doses_total
FROM gold_fact_daily
LEFT JOIN gold_country_enriched USING (iso_code)
GROUP BY ALL
