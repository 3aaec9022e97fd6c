-- The rows that the dimensions leave out: those of the source less those kept, per code.
WITH codes AS (
    SELECT 'airlines' AS dimension, code, count(*) AS source_rows,
        (SELECT count(*) FROM dim_airlines WHERE iata_code = code) AS kept,
        (SELECT count(*) FROM history_facts WHERE airline_iata_code = code) AS flights
    FROM (SELECT nullif(iata, '') AS code FROM raw_airlines) GROUP BY code
    UNION ALL
    SELECT 'airports', code, count(*),
        (SELECT count(*) FROM dim_airports WHERE iata_code = code),
        (SELECT count(*) FROM history_facts WHERE origin_airport = code)
    FROM (SELECT iata_code AS code FROM raw_airports) GROUP BY code
)
SELECT dimension, code,
    CASE WHEN code IS NULL THEN 'no_code' WHEN kept = 0 THEN 'junk_code' ELSE 'shared_code' END
        AS reason,
    source_rows - kept AS dropped_rows, flights
FROM codes
WHERE source_rows > kept
