-- Each month's cancellations by code.
SELECT month_start, cancellation_code, count(*) AS cancelled,
    count(*) / any_value(month_cancelled) AS share, count(*) / any_value(month_flights) AS rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS month_flights,
        count(*) FILTER (is_cancelled) OVER (PARTITION BY month_start) AS month_cancelled
    FROM history_facts
)
WHERE is_cancelled
GROUP BY ALL
