-- Per airline, the flights whose fields contradict each other.
SELECT airline_iata_code, count(*) AS flights,
    count(*) FILTER (list_count([
        crs_departure_time, departure_time, crs_arrival_time, arrival_time, wheels_off_time,
        wheels_on_time
    ]) > list_count([
        crs_departure_minute, departure_minute, crs_arrival_minute, arrival_minute,
        wheels_off_minute, wheels_on_minute
    ])) AS bad_clock,
    count(*) FILTER (
        (CAST(delay_time AS BIGINT) + crs_departure_minute - departure_minute) % 1440 <> 0
    ) AS delay_mismatch,
    count(*) FILTER (air_time > actual_elapsed_time) AS air_exceeds_elapsed,
    count(air_time) FILTER (is_cancelled) AS cancelled_but_flown,
    count(*) FILTER (operated = (cancellation_code IS NOT NULL)) AS code_mismatch,
    count(*) FILTER (operated AND actual_elapsed_time IS NULL) AS no_arrival
FROM history_facts
GROUP BY airline_iata_code
