-- Each repeated key, as a collision, a conflict or a plain repeat.
SELECT pk, count(*) AS row_count, count(DISTINCT batch_date) AS batches,
    count(DISTINCT text) AS versions,
    CASE
        WHEN count(DISTINCT (dt, crs_departure_time, airline_iata_code, flight_number)) > 1
            THEN 'collision'
        WHEN count(DISTINCT text) > 1 THEN 'conflict'
        ELSE 'repeat'
    END AS kind
FROM history_facts
GROUP BY pk HAVING count(*) > 1
