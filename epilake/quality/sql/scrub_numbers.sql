WITH scrubbed AS (
    SELECT
        iso_code, population_density AS raw_density, gdp_per_capita AS raw_gdp,
        [regexp_replace(written, '[^0-9.-]', '', 'g') FOR written IN [raw_density, raw_gdp]] AS remains,
        [if(rest SIMILAR TO '-?(\d+\.?\d*|\.\d+)', try_cast(rest AS DOUBLE), NULL) FOR rest IN remains] AS numbers
    FROM country_dataset
)
SELECT iso_code, raw_density, raw_gdp, numbers[1] AS population_density, numbers[2] AS gdp_per_capita FROM scrubbed
