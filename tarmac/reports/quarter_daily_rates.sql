-- Rates per day of the first quarter of 2016.
SELECT dt,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM history_facts
WHERE dt BETWEEN DATE '2016-01-01' AND DATE '2016-03-31'
GROUP BY ALL
