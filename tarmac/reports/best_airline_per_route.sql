-- The most dependable airline on each route, and the runner-up.
WITH offers AS (
    SELECT origin_airport, destination_airport, airline_iata_code, name AS airline_name,
        count(*) AS flights, count(*) FILTER (operated AND NOT is_delayed) / count(*) AS on_time_rate
    FROM history_facts LEFT JOIN dim_airlines ON airline_iata_code = iata_code
    WHERE COLUMNS(['origin_airport', 'destination_airport', 'airline_iata_code']) IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 20
)
SELECT *,
    CAST(count(*) OVER (PARTITION BY origin_airport, destination_airport) AS INTEGER) AS competitors,
    lead(airline_iata_code) OVER merit AS runner_up, lead(on_time_rate) OVER merit AS runner_up_rate
FROM offers
WINDOW merit AS (
    PARTITION BY origin_airport, destination_airport
    ORDER BY on_time_rate DESC, flights DESC, airline_iata_code
)
QUALIFY row_number() OVER merit = 1
