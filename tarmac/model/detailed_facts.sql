-- The typed rows of raw_flights, each with what counts of the second feed.
WITH feed AS (
    SELECT batch_date AS detail_batch_date, nullif(tail_num, '') AS tail_number,
        nullif(op_carrier, '') AS airline_iata_code,
        regexp_extract(
            trim(fl_date, ' '), '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$', ['y', 'm', 'd']
        ) AS ymd,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS INTEGER)
            END
            FOR text IN [op_carrier_fl_num, crs_dep_time, diverted]
        ] AS numbers
    FROM flight_details
),
details AS (
    SELECT detail_batch_date, tail_number, numbers[3] = 1 AS is_diverted,
        try_cast(
            nullif(ymd.y, '0000') || '-' || coalesce(nullif(ymd.m, ''), '1') || '-'
            || coalesce(nullif(ymd.d, ''), '1') AS DATE
        ) AS dt,
        printf('%04d', numbers[2])[:2] || ':' || printf('%04d', numbers[2])[3:] AS crs_departure_time,
        airline_iata_code, numbers[1] AS flight_number
    FROM feed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dt, crs_departure_time, airline_iata_code, flight_number
        ORDER BY detail_batch_date DESC, tail_number DESC NULLS LAST, numbers[3] DESC NULLS LAST
    )
)
SELECT * FROM history_facts
LEFT JOIN details USING (dt, crs_departure_time, airline_iata_code, flight_number)
