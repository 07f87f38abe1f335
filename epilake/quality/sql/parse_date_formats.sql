-- uses: raw_panel_keys
WITH spellings AS (
    SELECT table_name, date AS raw_date, count(*) AS n_rows FROM raw_panel_keys GROUP BY ALL
), shaped AS (
    SELECT *, CASE
        WHEN raw_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'YYYY-MM-DD'
        WHEN raw_date SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' THEN 'YYYY-MM-DD HH:MM:SS'
        WHEN raw_date SIMILAR TO '\d{4}/\d\d/\d\d' THEN 'YYYY/MM/DD'
        WHEN raw_date SIMILAR TO '\d{8}' THEN 'YYYYMMDD'
    END AS shape
    FROM spellings
)
SELECT
    table_name,
    raw_date,
    CASE WHEN shape IS NOT NULL AND raw_date >= '0001'
        THEN try_strptime(translate(raw_date, '-/', '')[:8], '%Y%m%d')::DATE END AS date,
    if(date IS NULL, NULL, shape) AS matched_format,
    n_rows
FROM shaped
