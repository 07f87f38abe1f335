SELECT payload_id, fetched_at, http_status, CASE
    WHEN http_status <> 200 THEN 'error_status'
    WHEN body IS NULL THEN 'no_body'
    WHEN json_type(if(json_valid(body), body, 'null')) <> 'ARRAY' THEN 'not_a_json_array'
END AS problem
FROM country_payloads
WHERE problem IS NOT NULL
