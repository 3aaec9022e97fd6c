-- Rates per month, quarter, semester and year, and in total.
SELECT
    CASE
        WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
        WHEN semester IS NOT NULL THEN 'semester' WHEN year IS NOT NULL THEN 'year' ELSE 'total'
    END AS level,
    year, semester, quarter, month,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    count(*) FILTER (is_delayed) / count(*) AS delay_rate,
    count(*) FILTER (is_cancelled) / count(*) AS cancel_rate, avg(delay_time) AS mean_delay
FROM (
    SELECT *, CAST(year(dt) AS INTEGER) AS year, if(month(dt) <= 6, 1, 2) AS semester,
        CAST(quarter(dt) AS INTEGER) AS quarter, CAST(month(dt) AS INTEGER) AS month
    FROM history_facts WHERE dt IS NOT NULL
)
GROUP BY ROLLUP (year, semester, quarter, month) HAVING count(*) > 0
