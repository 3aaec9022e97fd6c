-- Counts per holder of the airline code in the edition in force on the day of the flight.
WITH in_edition AS (
    SELECT *, (SELECT max(edition_date) FROM airline_editions WHERE edition_date <= dt) AS edition
    FROM history_facts
)
SELECT airline_iata_code, iata_code IS NOT NULL AS listed, name, active,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled
FROM in_edition
LEFT JOIN chosen_airlines ON edition = edition_date AND airline_iata_code = iata_code
GROUP BY ALL
