-- The stretches of days for which an airline reported nothing.
WITH reported AS (
    SELECT DISTINCT airline_iata_code, dt FROM history_facts
    WHERE dt IS NOT NULL AND airline_iata_code IS NOT NULL
),
gaps AS (
    SELECT airline_iata_code, dt + 1 AS gap_start,
        lead(dt) OVER (PARTITION BY airline_iata_code ORDER BY dt) - 1 AS gap_end
    FROM reported
)
SELECT *, CAST(gap_end - gap_start + 1 AS INTEGER) AS missing_days,
    missing_days - CAST(
        (SELECT count(DISTINCT dt) FROM reported WHERE dt BETWEEN gap_start AND gap_end) AS INTEGER
    ) AS silent_days
FROM gaps
WHERE gap_start <= gap_end
