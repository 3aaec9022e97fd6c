-- One airline per code in each edition; the original list has a null edition_date.
WITH listed AS (
    SELECT CAST(NULL AS DATE) AS edition_date, nullif(COLUMNS(*), '') AS '\0' FROM raw_airlines
    UNION ALL
    SELECT edition_date, nullif(COLUMNS(* EXCLUDE (edition_date)), '') FROM airline_editions
)
SELECT edition_date, iata AS iata_code, icao AS icao_code, name, callsign, country,
    listed.active = 'Y' AS active
FROM listed
WHERE iata NOT IN ('&T', '++', '-+', '--', '..', '-')
QUALIFY 1 = row_number() OVER (
    PARTITION BY edition_date, iata
    ORDER BY listed.active = 'Y' DESC NULLS LAST, airline_id NULLS FIRST, name NULLS FIRST,
        icao NULLS FIRST, callsign NULLS FIRST, country NULLS FIRST
)
