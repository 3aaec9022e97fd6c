-- The flights after each day was replaced by its last accepted delivery.
WITH new_days AS (
    SELECT * FROM incoming_facts
    WHERE dt IS NOT NULL AND batch_date NOT IN (
        SELECT batch_date FROM incoming_facts GROUP BY batch_date, pk HAVING count(*) > 1
    )
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY dt)
)
SELECT pk, dt, origin_airport, destination_airport, delay_time, is_cancelled, batch_date
FROM (SELECT * FROM history_facts ANTI JOIN new_days USING (dt) UNION ALL SELECT * FROM new_days)
