-- Each airline's delayed flights by main reason.
SELECT airline_iata_code, main_delay_reason, count(*) AS flights,
    count(*) FILTER (delay_is_carrier) AS carrier_involved,
    CAST(sum(delay_time) AS BIGINT) AS delay_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY airline_iata_code) AS share
FROM history_facts
WHERE is_delayed
GROUP BY airline_iata_code, main_delay_reason
