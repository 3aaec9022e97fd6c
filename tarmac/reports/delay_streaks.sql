-- The runs of at least five bad operating days of one flight number and origin.
WITH days AS (
    SELECT airline_iata_code, flight_number, origin_airport, dt,
        bool_or(is_delayed OR NOT operated) AS bad, max(delay_time) AS delay
    FROM history_facts
    WHERE COLUMNS(['dt', 'airline_iata_code', 'flight_number', 'origin_airport']) IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *,
        rank() OVER (PARTITION BY airline_iata_code, flight_number, origin_airport ORDER BY dt)
        - rank() OVER (PARTITION BY airline_iata_code, flight_number, origin_airport, bad ORDER BY dt)
            AS run
    FROM days
)
SELECT airline_iata_code, flight_number, origin_airport, min(dt) AS first_dt, max(dt) AS last_dt,
    CAST(count(*) AS INTEGER) AS days, max(delay) AS max_delay
FROM runs
WHERE bad
GROUP BY airline_iata_code, flight_number, origin_airport, run HAVING count(*) >= 5
