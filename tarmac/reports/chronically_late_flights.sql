-- The services that were mostly late or cancelled in a month.
WITH bad_months AS (
    SELECT airline_iata_code, flight_number, origin_airport, destination_airport, month_start,
        count(*) AS flights, count(*) FILTER (is_cancelled OR arrival_delay > 30) AS bad_flights
    FROM history_facts
    WHERE COLUMNS('^(dt|airline_iata_code|flight_number|.*_airport)$') IS NOT NULL
    GROUP BY ALL HAVING flights >= 10 AND 2 * bad_flights > flights
),
runs AS (
    SELECT *, year(month_start) * 12 + month(month_start) - row_number() OVER (
        PARTITION BY airline_iata_code, flight_number, origin_airport, destination_airport
        ORDER BY month_start
    ) AS run
    FROM bad_months
)
SELECT * EXCLUDE (run), CAST(row_number() OVER (
    PARTITION BY airline_iata_code, flight_number, origin_airport, destination_airport, run
    ORDER BY month_start
) AS INTEGER) AS months_running
FROM runs
