-- uses: gold_fact_daily
SELECT *
FROM gold_fact_daily
QUALIFY date = max(date) OVER (PARTITION BY iso_code)
