-- Each airline's connections per airport, formed one by one and then counted.
WITH legs AS (
    SELECT * FROM history_facts
    WHERE COLUMNS('^(airline_iata_code|.*_airport|planned_arrival)$') IS NOT NULL
),
pairs AS (
    SELECT b.origin_airport AS airport, b.airline_iata_code, a.operated AND b.operated AS both_flew,
        date_diff('minute', a.planned_arrival, b.planned_departure) + coalesce(b.delay_time, 0)
            - coalesce(a.arrival_delay, 0) AS minutes_left
    FROM (SELECT *, CAST(planned_arrival AS DATE) + unnest([0, 1]) AS onward_day FROM legs) a
    JOIN legs b ON b.airline_iata_code = a.airline_iata_code
        AND b.origin_airport = a.destination_airport AND b.destination_airport <> a.origin_airport
        AND CAST(b.planned_departure AS DATE) = a.onward_day
        AND date_diff('minute', a.planned_arrival, b.planned_departure) BETWEEN 45 AND 180
)
SELECT airport, airline_iata_code, count(*) AS connections,
    count(*) FILTER (NOT both_flew) AS cancelled,
    count(*) FILTER (both_flew AND minutes_left < 30) AS missed,
    count(*) FILTER (both_flew AND minutes_left >= 30) / count(*) AS success_rate
FROM pairs
GROUP BY ALL
