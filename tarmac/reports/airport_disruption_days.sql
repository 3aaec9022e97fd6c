-- The days on which an origin did far worse than in the four weeks before.
WITH days AS (
    SELECT origin_airport, dt, count(*) AS flights,
        count(*) FILTER (is_cancelled OR delay_time >= 60) AS disrupted,
        count(*) FILTER ((is_cancelled OR delay_time >= 60) AND main_delay_reason = 'weather')
            AS weather_led
    FROM history_facts GROUP BY ALL
),
compared AS (
    SELECT day.* EXCLUDE (weather_led), CAST(sum(past.flights) AS BIGINT) AS baseline_flights,
        CAST(sum(past.disrupted) AS BIGINT) AS baseline_disrupted, day.weather_led
    FROM days AS day
    JOIN days past ON past.origin_airport = day.origin_airport AND day.dt - past.dt BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * FROM compared
WHERE disrupted >= 2 AND baseline_flights >= 20
    AND disrupted * baseline_flights > 3 * baseline_disrupted * flights
