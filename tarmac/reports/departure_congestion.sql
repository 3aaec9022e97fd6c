-- Delays per origin by the number of departures planned within half an hour.
WITH loaded AS (
    SELECT *, count(*) OVER (
        PARTITION BY origin_airport ORDER BY planned_departure
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
    ) AS neighbours
    FROM history_facts
    WHERE origin_airport IS NOT NULL AND planned_departure IS NOT NULL
)
SELECT origin_airport, CAST(2 ** floor(log2(neighbours)) AS BIGINT) AS load_band,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed, avg(delay_time) AS mean_delay
FROM loaded
GROUP BY ALL
