-- Each night's four tables, built from scratch out of all that had been delivered by then.
WITH nights AS (
    SELECT batch_date AS release_date, count(*) = count(DISTINCT pk) AS batch_accepted,
        (SELECT max(edition_date) FROM chosen_airlines WHERE edition_date <= batch_date) AS list,
        (SELECT max(edition_date) FROM chosen_airports WHERE edition_date <= batch_date) AS register
    FROM incoming_facts
    GROUP BY batch_date
),
carriers AS (
    SELECT release_date, iata_code, active
    FROM nights JOIN chosen_airlines ON edition_date IS NOT DISTINCT FROM list
),
places AS (
    SELECT release_date, iata_code
    FROM nights JOIN chosen_airports ON edition_date IS NOT DISTINCT FROM register
),
deliveries AS (
    SELECT dt, is_delayed, airline_iata_code, origin_airport, destination_airport,
        CASE feed WHEN 'history' THEN DATE '0001-01-01' ELSE batch_date END AS since
    FROM typed_flights
    WHERE feed = 'history'
        OR dt IS NOT NULL AND batch_date IN (SELECT release_date FROM nights WHERE batch_accepted)
),
facts AS (
    SELECT * FROM nights JOIN deliveries ON since <= release_date
    QUALIFY since = max(since) OVER (PARTITION BY release_date, dt)
)
SELECT n.release_date, n.batch_accepted, count(f.since) AS flights,
    count(DISTINCT [f.dt]) FILTER (f.since IS NOT NULL) AS dates,
    (SELECT count(*) FROM carriers WHERE release_date = n.release_date) AS airlines,
    (SELECT count(*) FROM places WHERE release_date = n.release_date) AS airports,
    count(*) FILTER (f.is_delayed) AS delayed, count(*) FILTER (a.active) AS active_airline_flights,
    count(o.iata_code || d.iata_code) AS listed_route_flights
FROM nights n
LEFT JOIN facts f ON f.release_date = n.release_date
LEFT JOIN carriers a ON a.release_date = n.release_date AND a.iata_code = f.airline_iata_code
LEFT JOIN places o ON o.release_date = n.release_date AND o.iata_code = f.origin_airport
LEFT JOIN places d ON d.release_date = n.release_date AND d.iata_code = f.destination_airport
GROUP BY n.release_date, n.batch_accepted
