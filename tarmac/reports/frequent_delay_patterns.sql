-- The frequent patterns of one to three attributes with a lift of at least 1.5.
WITH used AS (
    SELECT airline_iata_code, origin_airport, CAST(month(dt) AS INTEGER) AS month,
        CAST(isodow(dt) AS INTEGER) AS weekday, planned_hour // 6 AS day_part, is_delayed
    FROM history_facts
    WHERE COLUMNS(['dt', 'airline_iata_code', 'origin_airport', 'planned_hour']) IS NOT NULL
),
patterns AS (
    SELECT airline_iata_code, origin_airport, month, weekday, day_part, count(*) AS flights,
        count(*) FILTER (is_delayed) AS delayed,
        (SELECT count(*) FROM used) AS n, (SELECT count(*) FROM used WHERE is_delayed) AS d
    FROM used
    GROUP BY CUBE (airline_iata_code, origin_airport, month, weekday, day_part)
    HAVING bit_count(grouping(airline_iata_code, origin_airport, month, weekday, day_part))
        BETWEEN 2 AND 4
)
SELECT * EXCLUDE (n, d), (delayed / flights) / (d / n) AS lift
FROM patterns
WHERE d > 0 AND flights >= 30 AND flights * 1000 >= n AND 2 * delayed * n >= 3 * flights * d
