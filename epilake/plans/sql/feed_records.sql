WITH arrays AS (
    SELECT payload_id, fetched_at, json_extract(if(json_valid(body), body, 'null'), '$[*]') AS items
    FROM country_payloads
    WHERE http_status = 200
), records AS (
    SELECT payload_id, fetched_at, generate_subscripts(items, 1) AS record_no, unnest(items) AS record FROM arrays
)
SELECT
    payload_id, fetched_at, record_no,
    upper(record ->> '$.cca3') AS iso_code,
    record ->> '$.name.common' AS country_name,
    record ->> '$.name.official' AS official_name,
    record ->> '$.region' AS region,
    record ->> '$.subregion' AS subregion,
    record ->> '$.capital[0]' AS capital,
    try_cast(record ->> '$.area' AS DOUBLE) AS area,
    try_cast(record ->> '$.latlng[0]' AS DOUBLE) AS lat,
    try_cast(record ->> '$.latlng[1]' AS DOUBLE) AS lon,
    CASE WHEN json_type(record, '$.languages') = 'OBJECT'
        THEN coalesce(array_to_string(record ->> '$.languages.*', ','), '') END AS languages,
    CASE WHEN json_type(record, '$.currencies') = 'OBJECT'
        THEN coalesce(array_to_string(json_keys(record, '$.currencies'), ','), '') END AS currencies,
    try_cast(record ->> '$.population' AS DOUBLE) AS population_api
FROM records
WHERE iso_code IS NOT NULL
