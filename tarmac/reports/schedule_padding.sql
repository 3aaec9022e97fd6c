-- The slack in each airline's planned durations, and the delays that it absorbs.
SELECT airline_iata_code, count(*) AS flights, avg(padding) AS mean_padding,
    sum(padding) / sum(crs_elapsed_time) AS padding_share, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_delayed AND padding >= delay_time) AS recovered,
    recovered / nullif(delayed, 0) AS recovery_rate
FROM (SELECT *, CAST(crs_elapsed_time AS BIGINT) - actual_elapsed_time AS padding FROM history_facts)
WHERE operated AND delay_time IS NOT NULL AND crs_elapsed_time > 0 AND actual_elapsed_time > 0
GROUP BY airline_iata_code
