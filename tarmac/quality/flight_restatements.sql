-- The flights that the latest delivery of each incoming day adds, removes or changes.
WITH sides AS (
    SELECT * FROM history_facts WHERE dt IN (SELECT dt FROM incoming_facts)
    UNION ALL
    SELECT * FROM incoming_facts
    WHERE dt IS NOT NULL QUALIFY batch_date = max(batch_date) OVER (PARTITION BY dt)
),
keys AS (
    SELECT feed, dt, pk, max(delay_time) AS delay,
        list_sort(list(DISTINCT (origin_airport, destination_airport, delay_time, is_cancelled)))
            AS versions
    FROM sides GROUP BY ALL
)
SELECT dt, pk,
    CASE WHEN a.feed IS NULL THEN 'added' WHEN b.feed IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    a.delay AS old_delay, b.delay AS new_delay
FROM (SELECT * FROM keys WHERE feed = 'history') a
FULL JOIN (SELECT * FROM keys WHERE feed = 'incoming') b USING (dt, pk)
WHERE a.versions IS DISTINCT FROM b.versions
