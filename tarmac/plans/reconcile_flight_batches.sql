-- What an undisturbed load of the incoming batches leaves in the log and in the fact table.
SELECT batch_date,
    CASE WHEN count(DISTINCT pk) = count(*) THEN 'loaded' ELSE 'refused' END AS status,
    count(*) AS delivered_rows,
    CASE WHEN status = 'loaded' THEN count(*) ELSE 0 END AS stored_rows,
    true AS is_consistent
FROM incoming_facts
GROUP BY batch_date
