-- Minutes between gate and runway per airport and direction.
WITH taxis AS (
    SELECT origin_airport AS airport, 'out' AS direction,
        (wheels_off_minute - departure_minute + 1440) % 1440 AS minutes
    FROM history_facts WHERE operated
    UNION ALL
    SELECT destination_airport, 'in', (arrival_minute - wheels_on_minute + 1440) % 1440
    FROM history_facts WHERE operated
)
SELECT airport, direction, count(*) AS flights, avg(minutes) AS mean_minutes,
    median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM taxis
WHERE airport IS NOT NULL AND minutes <= 300
GROUP BY ALL
