-- The correlation of each two origins' daily delay rates.
WITH rates AS (
    SELECT origin_airport, dt, count(*) FILTER (is_delayed) / count(*) AS rate
    FROM history_facts GROUP BY ALL
)
SELECT a.origin_airport AS airport_a, b.origin_airport AS airport_b, count(*) AS days,
    CASE
        WHEN min(a.rate) = max(a.rate) OR min(b.rate) = max(b.rate) THEN NULL
        WHEN abs(corr(a.rate, b.rate)) <= 1e-9 THEN 0
        ELSE corr(a.rate, b.rate)
    END AS correlation
FROM rates a JOIN rates b ON a.dt = b.dt AND a.origin_airport < b.origin_airport
GROUP BY ALL HAVING count(*) >= 30
