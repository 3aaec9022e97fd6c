-- The monthly summary, computed afresh after each incoming day replaced its stored one.
WITH current_flights AS (
    SELECT * FROM history_facts ANTI JOIN incoming_facts USING (dt)
    UNION ALL
    SELECT * FROM incoming_facts QUALIFY batch_date = max(batch_date) OVER (PARTITION BY dt)
)
SELECT month_start, airline_iata_code,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    max(delay_time) AS max_delay,
    month_start IN (SELECT month_start FROM incoming_facts WHERE dt IS NOT NULL) AS refreshed
FROM current_flights
WHERE dt IS NOT NULL
GROUP BY month_start, airline_iata_code
