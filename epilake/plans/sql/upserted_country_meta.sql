-- uses: feed_records, dedupe_country_meta
WITH incoming AS (
    SELECT
        upper(trim(COLUMNS(['iso_code', 'country_name', 'official_name', 'region', 'subregion', 'capital']), ' ')),
        area AS area_km2, lat, lon, languages, currencies, try_cast(round(population_api) AS BIGINT) AS population_api
    FROM feed_records
    QUALIFY row_number() OVER (
        PARTITION BY trim(feed_records.iso_code, ' ') ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
)
SELECT *, 'kept' AS change_kind FROM dedupe_country_meta ANTI JOIN incoming USING (iso_code)
UNION ALL
SELECT *, 'updated' FROM incoming SEMI JOIN dedupe_country_meta USING (iso_code)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN dedupe_country_meta USING (iso_code)
