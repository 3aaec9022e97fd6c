-- The flights with a code whose trimmed upper-case form is another, listed one.
WITH cleaned AS (
    SELECT *, [
        translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FOR code IN [airline_iata_code, origin_airport, destination_airport]
    ] AS clean
    FROM history_facts
),
mended AS (
    SELECT f.pk AS old_pk, f.airline_iata_code AS old_airline, f.origin_airport AS old_origin,
        f.destination_airport AS old_destination,
        coalesce(CAST(dt AS VARCHAR), '-') || coalesce(crs_departure_time, '-')
            || coalesce(a.iata_code, f.airline_iata_code, '-')
            || coalesce(CAST(flight_number AS VARCHAR), '-') AS pk,
        coalesce(a.iata_code, f.airline_iata_code) AS airline_iata_code,
        coalesce(o.iata_code, f.origin_airport) AS origin_airport,
        coalesce(d.iata_code, f.destination_airport) AS destination_airport
    FROM cleaned f
    LEFT JOIN dim_airlines a ON a.iata_code = clean[1]
    LEFT JOIN dim_airports o ON o.iata_code = clean[2]
    LEFT JOIN dim_airports d ON d.iata_code = clean[3]
)
SELECT *, count(*) OVER (PARTITION BY pk) AS key_rows FROM mended
QUALIFY old_airline <> airline_iata_code OR old_origin <> origin_airport
    OR old_destination <> destination_airport
