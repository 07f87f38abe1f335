-- uses: silver_cases, gold_country_enriched
SELECT DISTINCT '(Todas)' AS region_filter, iso_code FROM silver_cases
UNION ALL
SELECT region, iso_code FROM gold_country_enriched WHERE region IS NOT NULL
