-- Rates per country of departure and country of arrival.
SELECT a.iso_country AS origin_country, b.iso_country AS destination_country,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM history_facts
LEFT JOIN dim_airports a ON origin_airport = a.iata_code
LEFT JOIN dim_airports b ON destination_airport = b.iata_code
GROUP BY ALL
