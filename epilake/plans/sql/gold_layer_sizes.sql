-- uses: gold_latest_by_date, gold_latest_vaccinated, gold_trend, gold_country_enriched
SELECT *
FROM (
    SELECT 'gold_fact_daily', 'table', count(*), count(DISTINCT iso_code), min(date), max(date)
    FROM gold_fact_daily
    UNION ALL
    SELECT 'gold_latest_by_date', 'view', count(*), count(DISTINCT iso_code), min(date), max(date)
    FROM gold_latest_by_date
    UNION ALL
    SELECT 'gold_latest_vaccinated', 'view', count(*), count(DISTINCT iso_code), min(date), max(date)
    FROM gold_latest_vaccinated
    UNION ALL
    SELECT 'gold_trend', 'view', count(*), count(DISTINCT iso_code), min(date), max(date)
    FROM gold_trend
    UNION ALL
    SELECT 'gold_country_enriched', 'view', count(*), count(DISTINCT iso_code), NULL, NULL
    FROM gold_country_enriched
) AS sizes (object_name, object_kind, n_rows, n_codes, first_date, last_date)
