-- Rates per 500 km of route length.
SELECT
    500 * CAST(floor(2 * 6371 * asin(list_distance(a.point, b.point) / 2) / 500) AS INTEGER)
        AS band_km,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM history_facts
LEFT JOIN located_airports a ON origin_airport = a.iata_code
LEFT JOIN located_airports b ON destination_airport = b.iata_code
GROUP BY ALL
