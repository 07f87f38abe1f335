-- uses: gold_country_enriched, cohort_by_continent
WITH by_region AS (SELECT iso_code FROM gold_country_enriched WHERE starts_with(region, 'AMER'))
FROM by_region
UNION ALL
FROM cohort_by_continent WHERE NOT EXISTS (FROM by_region)
