-- The rows of each batch by their outcome.
WITH checked AS (
    SELECT *, CASE
        WHEN dt IS NULL THEN 'bad_date'
        WHEN crs_departure_minute IS NULL THEN 'bad_departure_time'
        WHEN airline_iata_code IS NULL THEN 'bad_airline'
        WHEN flight_number IS NULL THEN 'bad_flight_number'
    END AS defect
    FROM history_facts
),
judged AS (
    SELECT batch_date, CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN count(DISTINCT text) OVER (PARTITION BY pk, defect) > 1 THEN 'key_conflict'
        WHEN row_number() OVER (PARTITION BY pk, defect ORDER BY batch_date) = 1 THEN 'loaded'
        ELSE 'repeat'
    END AS outcome
    FROM checked
)
SELECT batch_date, outcome, count(*) AS row_count FROM judged GROUP BY ALL
