-- The airline dimension compared with the newest edition.
SELECT iata_code,
    CASE
        WHEN a.iata_code IS NULL THEN 'added'
        WHEN b.iata_code IS NULL THEN 'removed'
        WHEN (a.icao_code, a.name, a.callsign, a.country, a.active)
            IS DISTINCT FROM (b.icao_code, b.name, b.callsign, b.country, b.active) THEN 'changed'
        ELSE 'same'
    END AS change,
    if(change = 'removed', a.name, b.name) AS name,
    if(change = 'removed', a.country, b.country) AS country,
    if(change = 'removed', a.active, b.active) AS active
FROM dim_airlines a
FULL JOIN (
    SELECT * FROM chosen_airlines
    WHERE edition_date = (SELECT max(edition_date) FROM airline_editions)
) b USING (iata_code)
