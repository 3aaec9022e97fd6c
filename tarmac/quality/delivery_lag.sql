-- Per airline, nearest-rank percentiles of the days from a flight to its delivery.
WITH airlines AS (
    SELECT airline_iata_code, count(*) AS flights,
        list_sort(list(CAST(batch_date - dt AS INTEGER))) AS lags
    FROM history_facts
    WHERE dt IS NOT NULL
    GROUP BY airline_iata_code
)
SELECT airline_iata_code, flights, lags[(50 * flights + 99) // 100] AS p50_days,
    lags[(95 * flights + 99) // 100] AS p95_days, lags[(99 * flights + 99) // 100] AS p99_days,
    lags[flights] AS max_days
FROM airlines
