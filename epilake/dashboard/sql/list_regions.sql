-- uses: gold_country_enriched
SELECT DISTINCT region FROM gold_country_enriched WHERE region IS NOT NULL
