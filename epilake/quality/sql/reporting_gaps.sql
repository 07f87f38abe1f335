-- uses: silver_cases
WITH days AS (
    SELECT DISTINCT iso_code, date
    FROM silver_cases
    WHERE new_cases IS NOT NULL AND date BETWEEN '2019-01-01' AND '2024-12-31'
)
SELECT
    days.iso_code, days.date + 1 AS gap_start, later.date - 1 AS gap_end, (gap_end - gap_start + 1)::INTEGER AS n_days
FROM days
ASOF JOIN days AS later ON days.iso_code = later.iso_code AND days.date < later.date
WHERE n_days > 0
