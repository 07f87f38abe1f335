-- uses: gold_fact_daily, americas_cohort
SELECT
    coalesce(sum(new_cases), 0) / nullif(count(DISTINCT date), 0) AS new_cases,
    coalesce(sum(new_deaths), 0) / nullif(count(DISTINCT date), 0) AS new_deaths,
    coalesce(sum(new_vaccinations), 0) / nullif(count(DISTINCT date), 0) AS new_vaccinations,
    round(coalesce(sum(new_deaths), 0) * 100000 // nullif(sum(new_cases), 0) / 10) / 100 AS death_rate_pct
FROM gold_fact_daily
SEMI JOIN americas_cohort USING (iso_code)
