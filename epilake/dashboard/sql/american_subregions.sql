-- uses: gold_country_enriched
SELECT iso_code, coalesce(subregion, 'Sem sub-região') AS subregion
FROM gold_country_enriched
WHERE starts_with(region, 'AMER')
