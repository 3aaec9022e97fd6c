-- Each aircraft's legs, with inherited delay followed back leg by leg.
WITH RECURSIVE legs AS (
    SELECT *, dense_rank() OVER (PARTITION BY tail_number ORDER BY planned_departure) AS leg
    FROM detailed_facts
    WHERE operated AND tail_number IS NOT NULL AND planned_departure IS NOT NULL
        AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY tail_number, planned_departure
        ORDER BY batch_date DESC, pk, origin_airport, destination_airport, delay_time,
            arrival_delay, planned_arrival, is_diverted
    )
),
turns AS MATERIALIZED (
    SELECT l.tail_number, l.planned_departure, l.pk, l.delay_time, i.pk AS inbound_pk,
        i.arrival_delay AS inbound_delay,
        date_diff('minute', i.planned_arrival, l.planned_departure) AS ground_minutes,
        CASE WHEN inbound_delay IS NULL OR l.delay_time IS NULL THEN 0 ELSE CAST(
            greatest(0, least(l.delay_time, inbound_delay - greatest(0, ground_minutes - 30))) AS INTEGER
        ) END AS inherited_minutes,
        l.leg
    FROM legs l LEFT JOIN legs i ON i.tail_number = l.tail_number AND i.leg = l.leg - 1
        AND i.destination_airport = l.origin_airport AND i.is_diverted IS NOT TRUE
        AND i.planned_arrival <= l.planned_departure
),
chains AS (
    SELECT *, pk AS root_pk, 0 AS depth FROM turns WHERE inherited_minutes = 0
    UNION ALL
    SELECT t.*, c.root_pk, c.depth + 1
    FROM chains c JOIN turns t ON t.tail_number = c.tail_number AND t.leg = c.leg + 1
    WHERE t.inherited_minutes > 0
)
SELECT * EXCLUDE (leg) FROM chains
