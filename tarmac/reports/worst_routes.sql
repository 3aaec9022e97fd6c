-- The twenty routes of at least 50 flights with the highest delay rate.
WITH routes AS (
    SELECT origin_airport, destination_airport, a.name AS origin_name, b.name AS destination_name,
        count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
        count(*) FILTER (is_delayed) / count(*) AS delay_rate
    FROM history_facts
    LEFT JOIN dim_airports a ON origin_airport = a.iata_code
    LEFT JOIN dim_airports b ON destination_airport = b.iata_code
    WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 50
)
SELECT CAST(
    row_number() OVER (ORDER BY delay_rate DESC, origin_airport, destination_airport) AS INTEGER
) AS position, *
FROM routes
QUALIFY position <= 20
