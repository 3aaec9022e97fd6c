-- The latest version of each complete key.
SELECT pk, dt, origin_airport, destination_airport, delay_time, is_cancelled, batch_date,
    min(batch_date) OVER (PARTITION BY pk) AS first_batch_date
FROM typed_flights
WHERE COLUMNS(['dt', 'crs_departure_time', 'airline_iata_code', 'flight_number']) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pk
    ORDER BY batch_date DESC, delay_time DESC NULLS LAST, is_cancelled DESC NULLS LAST,
        origin_airport DESC NULLS LAST, destination_airport DESC NULLS LAST
)
