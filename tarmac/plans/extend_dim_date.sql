-- The days of the history and of the incoming batches; is_new marks those only in the latter.
SELECT dt, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
    CAST(day(dt) AS INTEGER) AS day, CAST(quarter(dt) AS INTEGER) AS quarter,
    if(month(dt) <= 6, 1, 2) AS semester, bool_and(feed = 'incoming') AS is_new
FROM typed_flights
GROUP BY dt
