-- The codes that flights use but the dimensions lack.
SELECT role, code, count(*) AS flights, min(dt) AS first_dt, max(dt) AS last_dt
FROM (
    SELECT 'airline' AS role, airline_iata_code AS code, dt
    FROM history_facts ANTI JOIN dim_airlines ON airline_iata_code = iata_code
    UNION ALL
    SELECT 'origin', origin_airport, dt
    FROM history_facts ANTI JOIN dim_airports ON origin_airport = iata_code
    UNION ALL
    SELECT 'destination', destination_airport, dt
    FROM history_facts ANTI JOIN dim_airports ON destination_airport = iata_code
)
GROUP BY ALL
