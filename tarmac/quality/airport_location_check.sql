-- Per airport, its routes whose length and median air time give an impossible speed.
WITH routes AS (
    SELECT origin_airport, destination_airport, median(air_time) AS minutes
    FROM history_facts
    WHERE origin_airport <> destination_airport AND air_time > 0
    GROUP BY ALL
),
speeds AS (
    SELECT unnest([origin_airport, destination_airport]) AS airport,
        60 * 2 * 6371 * asin(least(list_distance(here.point, there.point) / 2, 1)) / minutes AS kmh
    FROM routes
    JOIN located_airports AS here ON here.iata_code = origin_airport
    JOIN located_airports AS there ON there.iata_code = destination_airport
)
SELECT airport, count(*) AS routes,
    count(*) FILTER (kmh NOT BETWEEN 100 AND 1200) AS implausible_routes,
    2 * implausible_routes > count(*) AS is_suspect
FROM speeds
GROUP BY airport
