-- Rates per airline code, with the airline's attributes.
SELECT airline_iata_code, name, country, active,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM history_facts LEFT JOIN dim_airlines ON airline_iata_code = iata_code
GROUP BY ALL
