-- uses: silver_cases, silver_revisions
WITH winners AS (
    SELECT * EXCLUDE (revision_id, received_at), revision_id
    FROM silver_revisions
    QUALIFY row_number() OVER (PARTITION BY iso_code, country, date ORDER BY received_at DESC, revision_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT cases.*, NULL
FROM silver_cases AS cases
ANTI JOIN winners
    ON cases.iso_code = winners.iso_code
    AND cases.date = winners.date
    AND cases.country IS NOT DISTINCT FROM winners.country
