-- uses: raw_panel_keys
WITH instants (table_name, micros) AS (
    SELECT table_name, epoch_us(try_cast(date AS DATE))
    FROM raw_panel_keys
    WHERE date SIMILAR TO '\d{4}-\d\d-\d\d' AND date >= '0001'
    UNION ALL
    SELECT 'policy_dataset', epoch_us(ingested_at) FROM policy_dataset
    UNION ALL
    SELECT 'case_revisions', epoch_us(received_at) FROM case_revisions
), since_year_one AS (
    SELECT table_name, micros - epoch_us(TIMESTAMP '0001-01-01') AS micros FROM instants WHERE micros IS NOT NULL
), sorted AS (
    SELECT table_name, count(*) AS n, sum(micros) // count(*) AS mean, list(micros ORDER BY micros) AS v
    FROM since_year_one
    GROUP BY table_name
), figures AS (
    SELECT table_name, n, [mean] || [
        (v[k * (n - 1) // 4 + 1] * (4 - k * (n - 1) % 4) + v[(k * (n - 1) + 3) // 4 + 1] * (k * (n - 1) % 4)) // 4
        FOR k IN range(5)
    ] AS micros
    FROM sorted
), times AS (
    SELECT table_name, n, [TIMESTAMP '0001-01-01' + to_microseconds((m - m % 1000000)::BIGINT) FOR m IN micros] AS t
    FROM figures
)
SELECT
    table_name, column_name, coalesce(n, 0) AS n_values,
    t[1] AS mean, t[2] AS min_value, t[3] AS q1, t[4] AS median, t[5] AS q3, t[6] AS max_value
FROM (
    VALUES ('cases_dataset', 'date'), ('tests_dataset', 'date'), ('hospital_dataset', 'date'),
        ('vaccination_dataset', 'date'), ('policy_dataset', 'ingested_at'), ('case_revisions', 'received_at')
) AS described (table_name, column_name)
LEFT JOIN times USING (table_name)
