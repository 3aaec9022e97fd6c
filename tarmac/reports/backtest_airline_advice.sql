-- Each airline's month on a route, beside all that was known of it there when the month began.
WITH used AS (
    SELECT month_start, dt, batch_date, origin_airport, destination_airport, airline_iata_code,
        CAST(operated AND NOT is_delayed AS INTEGER) AS on_time
    FROM history_facts
    WHERE COLUMNS('^(dt|origin_airport|destination_airport|airline_iata_code)$') IS NOT NULL
),
months AS (
    SELECT month_start, origin_airport, destination_airport, airline_iata_code,
        count(*) AS flights, sum(on_time) / count(*) AS actual_rate,
        CAST(sum(count(*)) OVER market - count(*) AS BIGINT) AS other_flights,
        (sum(sum(on_time)) OVER market - sum(on_time)) / nullif(other_flights, 0) AS other_rate
    FROM used
    GROUP BY 1, 2, 3, 4
    WINDOW market AS (PARTITION BY month_start, origin_airport, destination_airport)
),
records AS (
    SELECT m.*, count(*) AS known, sum(k.on_time) / count(*) AS promised_rate
    FROM months m JOIN used k USING (origin_airport, destination_airport, airline_iata_code)
    WHERE k.dt < m.month_start AND k.batch_date < m.month_start
    GROUP BY ALL
    HAVING known >= 20
)
SELECT month_start, origin_airport, destination_airport,
    CAST(count(*) OVER market AS INTEGER) AS competitors, airline_iata_code, promised_rate, flights,
    actual_rate, other_flights, other_rate
FROM records
WINDOW market AS (PARTITION BY month_start, origin_airport, destination_airport)
QUALIFY 1 = row_number() OVER (market ORDER BY promised_rate DESC, known DESC, airline_iata_code)
