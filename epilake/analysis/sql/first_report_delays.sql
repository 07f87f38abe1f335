SELECT
    iso_code,
    count(*) AS n_rows,
    quantile_cont(delay, 0.5) AS median_delay_days,
    quantile_cont(delay, 0.95) AS p95_delay_days,
    max(delay)::INT AS max_delay_days,
    avg((delay <= 0)::INT) AS share_within_0d,
    avg((delay <= 3)::INT) AS share_within_3d,
    avg((delay <= 7)::INT) AS share_within_7d
FROM (
    SELECT upper(trim(raw.iso_code, ' ')) AS iso_code, greatest(received_at::DATE - try_cast(date AS DATE), 0) AS delay
    FROM case_first_reports AS raw
    WHERE upper(raw.iso_code) NOT LIKE 'OWID_%'
      AND date SIMILAR TO '\d{4}-\d\d-\d\d'
      AND try_cast(date AS DATE) >= DATE '0001-01-01'
)
GROUP BY iso_code
