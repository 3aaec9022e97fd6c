-- The next operated flight on the route of each cancelled one, within two days.
WITH legs AS (
    SELECT * FROM history_facts WHERE COLUMNS('_airport$|^planned_departure$') IS NOT NULL
),
operated_slots AS (
    SELECT origin_airport, destination_airport, planned_departure, min(pk) AS pk
    FROM legs WHERE operated GROUP BY ALL
),
following AS (
    SELECT a.pk, a.origin_airport, a.destination_airport, b.pk AS following_pk,
        date_diff('minute', a.planned_departure, b.planned_departure) AS minutes
    FROM (SELECT * FROM legs WHERE NOT operated) a
    ASOF LEFT JOIN operated_slots b ON a.origin_airport = b.origin_airport
        AND a.destination_airport = b.destination_airport
        AND a.planned_departure < b.planned_departure
)
SELECT pk, origin_airport, destination_airport, if(minutes <= 2880, following_pk, NULL) AS next_pk,
    CAST(if(minutes <= 2880, minutes, NULL) AS INTEGER) AS wait_minutes
FROM following
