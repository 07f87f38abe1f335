-- uses: silver_revisions
SELECT
    date_trunc('week', received_at)::DATE AS week_start, iso_code, count(*) AS n_messages,
    count(*) FILTER (delay > 7) AS n_late, max(delay)::INTEGER AS max_delay_days, avg(delay) AS mean_delay_days
FROM (SELECT *, received_at::DATE - date AS delay FROM silver_revisions)
GROUP BY ALL
