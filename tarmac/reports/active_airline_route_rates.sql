-- Rates per route, over the flights of active airlines from large airports.
SELECT origin_airport, destination_airport,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM history_facts
WHERE airline_iata_code IN (SELECT iata_code FROM dim_airlines WHERE active)
    AND origin_airport IN (SELECT iata_code FROM dim_airports WHERE type = 'large_airport')
GROUP BY ALL
