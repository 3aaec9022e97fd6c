-- Each origin's pooled rates over the trailing 7 and 28 days.
WITH days AS (
    SELECT origin_airport, dt, count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
        count(*) FILTER (is_cancelled) AS cancelled
    FROM history_facts GROUP BY ALL
)
SELECT day.origin_airport, day.dt,
    CAST(sum(past.flights) FILTER (day.dt - past.dt < 7) AS BIGINT) AS flights_7d,
    sum(past.delayed) FILTER (day.dt - past.dt < 7) / flights_7d AS delay_rate_7d,
    sum(past.cancelled) FILTER (day.dt - past.dt < 7) / flights_7d AS cancel_rate_7d,
    CAST(sum(past.flights) AS BIGINT) AS flights_28d,
    sum(past.delayed) / flights_28d AS delay_rate_28d,
    sum(past.cancelled) / flights_28d AS cancel_rate_28d
FROM days AS day
JOIN days past ON past.origin_airport = day.origin_airport AND day.dt - past.dt BETWEEN 0 AND 27
GROUP BY day.origin_airport, day.dt
