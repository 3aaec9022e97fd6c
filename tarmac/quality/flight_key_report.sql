-- The key's figures per batch and in total.
SELECT batch_date, count(*) AS row_count, count(DISTINCT pk) AS distinct_keys,
    count(*) FILTER (pk IS NULL) AS null_keys,
    count(*) FILTER (
        dt IS NULL OR crs_departure_time IS NULL OR airline_iata_code IS NULL
        OR flight_number IS NULL
    ) AS incomplete_keys,
    count(*) = count(DISTINCT pk) AS passes
FROM history_facts
GROUP BY ROLLUP (batch_date)
