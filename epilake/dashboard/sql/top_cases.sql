-- uses: gold_fact_daily, covered_codes
WITH scores AS (
    SELECT
        country,
        iso_code,
        coalesce(sum(new_cases), 0)::BIGINT
            AS score
    FROM gold_fact_daily
    GROUP BY ALL
)
SELECT
    region_filter,
    row_number() OVER (PARTITION BY region_filter ORDER BY score DESC, iso_code, country)::INTEGER AS rank_no,
    country, iso_code, score AS cases_total
FROM scores
JOIN covered_codes USING (iso_code)
QUALIFY rank_no <= 10
