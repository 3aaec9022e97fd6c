-- Each day's rows after the incoming batches with a sound key were appended.
SELECT dt, count(*) AS flights, count(DISTINCT pk) AS distinct_keys,
    count(*) FILTER (feed = 'incoming') AS appended
FROM typed_flights
WHERE feed = 'history' OR batch_date NOT IN (
    SELECT batch_date FROM incoming_facts GROUP BY batch_date, pk HAVING count(*) > 1
)
GROUP BY dt
