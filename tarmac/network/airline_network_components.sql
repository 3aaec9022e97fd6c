-- For each airline and airport, all airports connected to it, reduced to the least and their count.
WITH RECURSIVE links AS (
    SELECT airline_iata_code, origin_airport AS here, destination_airport AS there FROM flown_legs
    UNION
    SELECT airline_iata_code, destination_airport, origin_airport FROM flown_legs
),
connected AS (
    SELECT DISTINCT airline_iata_code, here AS airport, here
    FROM links WHERE airline_iata_code IS NOT NULL
    UNION
    SELECT airline_iata_code, airport, there FROM connected JOIN links USING (airline_iata_code, here)
)
SELECT airline_iata_code, airport, min(here) AS component,
    CAST(count(*) AS INTEGER) AS component_size
FROM connected
GROUP BY ALL
