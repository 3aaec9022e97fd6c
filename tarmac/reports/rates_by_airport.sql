-- Each airport's departures and arrivals side by side.
WITH outbound AS (
    SELECT origin_airport AS airport, count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
        count(*) FILTER (is_cancelled) AS cancelled, avg(delay_time) AS mean_departure_delay
    FROM history_facts GROUP BY ALL
),
inbound AS (
    SELECT destination_airport AS airport, count(*) AS flights,
        count(*) FILTER (arrival_delay > 0) AS late, avg(arrival_delay) AS mean_arrival_delay
    FROM history_facts GROUP BY ALL
)
SELECT airport, name, municipality, coalesce(outbound.flights, 0) AS departures,
    coalesce(delayed, 0) AS delayed_departures, coalesce(cancelled, 0) AS cancelled_departures,
    coalesce(inbound.flights, 0) AS arrivals, coalesce(late, 0) AS late_arrivals,
    mean_departure_delay, mean_arrival_delay
FROM outbound FULL JOIN inbound USING (airport)
LEFT JOIN dim_airports ON airport = iata_code
WHERE airport IS NOT NULL
