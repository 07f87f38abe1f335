SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    upper(trim(country_name, ' ')) AS country_name,
    upper(trim(official_name, ' ')) AS official_name,
    upper(trim(region, ' ')) AS region,
    upper(trim(subregion, ' ')) AS subregion,
    upper(trim(capital, ' ')) AS capital,
    if(isfinite(area), area, NULL) AS area_km2,
    if(isfinite(lat), lat, NULL) AS lat,
    if(isfinite(lon), lon, NULL) AS lon,
    languages,
    currencies,
    try_cast(round(population_api) AS BIGINT) AS population_api
FROM country_meta AS raw
