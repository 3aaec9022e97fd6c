-- The departure delay of a leg by the arrival delay of the leg before it.
WITH legs AS (
    SELECT * FROM history_facts
    WHERE operated AND COLUMNS(
        '^(airline_iata_code|flight_number|.*_airport|planned_departure|arrival_delay)$'
    ) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dt, airline_iata_code, flight_number, planned_departure
        ORDER BY delay_time, arrival_delay, origin_airport, destination_airport
    )
),
turns AS (
    SELECT *, lead(delay_time) OVER rotation AS next_delay FROM legs
    WINDOW rotation AS (PARTITION BY dt, airline_iata_code, flight_number ORDER BY planned_departure)
    QUALIFY destination_airport = lead(origin_airport) OVER rotation
)
SELECT airline_iata_code,
    CASE
        WHEN arrival_delay >= 60 THEN '60_plus' WHEN arrival_delay >= 15 THEN '15_59'
        WHEN arrival_delay >= 1 THEN '1_14' ELSE 'on_time'
    END AS inbound_band,
    count(*) AS turns, count(*) FILTER (next_delay > 0) AS next_delayed,
    avg(next_delay) AS mean_next_delay
FROM turns
GROUP BY ALL
