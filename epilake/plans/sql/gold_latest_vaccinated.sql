-- uses: gold_fact_daily
SELECT *
FROM gold_fact_daily
QUALIFY date = max(date) FILTER (people_vaccinated IS NOT NULL) OVER (PARTITION BY iso_code)
