-- uses: cohort_kpis
SELECT
    replace(format('{:,}', trunc(coalesce(new_cases, 0))::BIGINT), ',', '.') AS cases_text,
    replace(format('{:,}', trunc(coalesce(new_deaths, 0))::BIGINT), ',', '.') AS deaths_text,
    replace(format('{:,}', trunc(coalesce(new_vaccinations, 0))::BIGINT), ',', '.') AS doses_text,
    replace(format('{:.2f}%', coalesce(death_rate_pct, 0) + 0.0), '.', ',') AS death_rate_text
FROM cohort_kpis
