-- Waits merged into stretches, with the queue counted at the start of each wait.
WITH kept AS (
    SELECT * FROM history_facts
    WHERE origin_airport IS NOT NULL AND planned_departure IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pk, origin_airport ORDER BY batch_date DESC, operated, delay_time DESC NULLS LAST
    )
),
waits AS (
    SELECT origin_airport, pk, delay_time, planned_departure AS since,
        planned_departure + to_minutes(delay_time) AS till,
        max(planned_departure + to_minutes(delay_time)) OVER (
            PARTITION BY origin_airport ORDER BY planned_departure, pk
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_till
    FROM kept WHERE operated AND is_delayed
),
stretches AS (
    SELECT *, count(*) FILTER (busy_till < since) OVER (
        PARTITION BY origin_airport ORDER BY since
    ) AS stretch
    FROM waits
),
queues AS (
    SELECT w.origin_airport, w.stretch, w.pk, w.since, w.till, w.delay_time, count(*) AS waiting
    FROM stretches w JOIN stretches o USING (origin_airport, stretch)
    WHERE o.since <= w.since AND w.since < o.till
    GROUP BY ALL
)
SELECT origin_airport, min(since) AS backlog_start, max(till) AS backlog_end, count(*) AS flights,
    CAST(sum(delay_time) AS BIGINT) AS delay_minutes, max(waiting) AS peak_waiting,
    first(since ORDER BY waiting DESC, since) AS peak_time
FROM queues
GROUP BY origin_airport, stretch
HAVING peak_waiting >= 2
