-- All flights that can be caught on each day from the busiest airport, and the first to arrive.
WITH RECURSIVE legs AS (
    SELECT dt, origin_airport, destination_airport, planned_departure, planned_arrival
    FROM flown_legs WHERE planned_arrival IS NOT NULL
),
caught AS (
    SELECT dt, origin_airport AS source, destination_airport AS airport,
        planned_arrival AS arrival, true AS nonstop
    FROM legs
    WHERE origin_airport = (
        SELECT origin_airport FROM legs GROUP BY 1 ORDER BY count(*) DESC, origin_airport LIMIT 1
    )
    UNION
    SELECT legs.dt, source, destination_airport, planned_arrival, false
    FROM caught JOIN legs ON legs.dt = caught.dt AND origin_airport = airport
        AND planned_departure >= arrival + INTERVAL 45 MINUTE
)
SELECT dt, airport, source, arrival AS earliest_arrival, nonstop
FROM caught
WHERE airport <> source
QUALIFY row_number() OVER (PARTITION BY dt, airport ORDER BY arrival, nonstop DESC) = 1
