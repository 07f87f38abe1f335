-- uses: silver_revisions
SELECT
    iso_code, country, date, revision_id, received_at, new_cases, new_deaths,
    count(*) OVER history AS n_revisions, new_cases - first_value(new_cases) OVER history AS cases_change
FROM silver_revisions
WINDOW history AS (PARTITION BY iso_code, country, date ORDER BY received_at, revision_id)
QUALIFY lead(revision_id) OVER history IS NULL
