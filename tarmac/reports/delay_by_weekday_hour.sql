-- Rates per weekday and planned hour.
SELECT CAST(isodow(dt) AS INTEGER) AS weekday, planned_hour AS hour,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM history_facts
WHERE dt IS NOT NULL AND planned_hour IS NOT NULL
GROUP BY ALL
