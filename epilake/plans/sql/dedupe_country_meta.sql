-- uses: silver_dim_country_meta
SELECT *
FROM silver_dim_country_meta
QUALIFY row_number() OVER (
    PARTITION BY iso_code
    ORDER BY
        list_count([country_name, official_name, region, subregion, capital, languages, currencies])
            + list_count([area_km2, lat, lon, population_api]) DESC,
        country_name, official_name, region, subregion, capital, area_km2, lat, lon, languages, currencies,
        population_api
) = 1
