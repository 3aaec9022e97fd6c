-- Each day's flights beside the median of the same weekday in the six weeks before it.
WITH reported AS (
    SELECT dt, count(*) AS flights FROM history_facts WHERE dt IS NOT NULL GROUP BY dt
),
days AS (
    SELECT dt, coalesce(flights, 0) AS flights
    FROM (SELECT min(dt) + CAST(unnest(range(max(dt) - min(dt) + 1)) AS INTEGER) AS dt FROM reported)
    LEFT JOIN reported USING (dt)
),
earlier AS (
    SELECT dt + 7 * unnest([1, 2, 3, 4, 5, 6]) AS dt, flights FROM reported
),
usual AS (
    SELECT dt, median(flights) AS usual_flights FROM earlier GROUP BY dt HAVING count(*) >= 3
)
SELECT dt, flights, usual_flights,
    CASE
        WHEN usual_flights IS NULL THEN 'unknown'
        WHEN flights = 0 THEN 'absent'
        WHEN flights < 0.75 * usual_flights THEN 'thin'
        WHEN flights > 1.25 * usual_flights THEN 'swollen'
        ELSE 'usual'
    END AS verdict
FROM days LEFT JOIN usual USING (dt)
WHERE flights > 0 OR usual_flights IS NOT NULL
