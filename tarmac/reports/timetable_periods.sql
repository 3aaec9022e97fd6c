-- Each service's runs of operating days with one planned time, beside the run before.
WITH days AS (
    SELECT airline_iata_code, flight_number, origin_airport, destination_airport, dt,
        min(crs_departure_minute) AS departure_minute, count(*) AS flights,
        count(*) FILTER (is_delayed) AS delayed
    FROM history_facts
    WHERE dt IS NOT NULL AND crs_departure_minute IS NOT NULL
        AND COLUMNS('^(airline_iata_code|flight_number|.*_airport)$') IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY service ORDER BY dt)
            - row_number() OVER (PARTITION BY service, departure_minute ORDER BY dt) AS run
    FROM (
        SELECT *, (airline_iata_code, flight_number, origin_airport, destination_airport) AS service
        FROM days
    )
),
periods AS (
    SELECT airline_iata_code, flight_number, origin_airport, destination_airport, departure_minute,
        min(dt) AS first_dt, max(dt) AS last_dt, CAST(sum(flights) AS BIGINT) AS flights,
        sum(delayed) / sum(flights) AS delay_rate
    FROM numbered
    GROUP BY 1, 2, 3, 4, 5, run
)
SELECT *,
    (departure_minute - lag(departure_minute) OVER sequence + 2160) % 1440 - 720 AS shift_minutes,
    lag(delay_rate) OVER sequence AS previous_delay_rate
FROM periods
WINDOW sequence AS (
    PARTITION BY airline_iata_code, flight_number, origin_airport, destination_airport
    ORDER BY first_dt
)
