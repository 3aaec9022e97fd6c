-- Every code in every edition, present or not, reduced to the editions in which it changes.
WITH grid AS (
    SELECT edition_date, unnest((SELECT list(DISTINCT iata_code) FROM chosen_airlines)) AS iata_code
    FROM (SELECT DISTINCT edition_date FROM airline_editions)
),
changes AS (
    SELECT *, a.iata_code IS NOT NULL AS present,
        (present, icao_code, name, callsign, country, active) AS state
    FROM grid LEFT JOIN chosen_airlines a USING (edition_date, iata_code)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY iata_code ORDER BY edition_date)
)
SELECT iata_code, edition_date AS valid_from,
    lead(edition_date) OVER (PARTITION BY iata_code ORDER BY edition_date) AS valid_to,
    icao_code, name, callsign, country, active
FROM changes
QUALIFY present
