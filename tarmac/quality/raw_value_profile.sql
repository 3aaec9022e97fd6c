-- What the lenient typing makes of each typed flight column.
WITH texts AS (
    SELECT column_name, batch_date, nullif(text, '') AS text,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS INTEGER)
        END AS number
    FROM raw_flights UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS('_num$|_time$|_delay$|^wheels|^cancelled$'))
    )
)
SELECT column_name, count(batch_date) - count(text) AS missing,
    count(text) - count(number) AS unreadable, count(number) AS readable,
    count(number) FILTER (trim(split_part(text, '.', 2), '0 ') <> '') AS truncated,
    min(number) AS min_value, max(number) AS max_value
FROM (DESCRIBE SELECT COLUMNS('_num$|_time$|_delay$|^wheels|^cancelled$') FROM raw_flights)
LEFT JOIN texts USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'fl_date', count(*) - count(text[1]), count(text[1]) - count(dt), count(dt), 0, NULL, NULL
FROM history_facts
