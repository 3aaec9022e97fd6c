-- Airlines ranked by delay rate per month, beside the month and the year before.
WITH months AS (
    SELECT month_start, airline_iata_code, count(*) AS flights,
        count(*) FILTER (is_delayed) / count(*) AS delay_rate
    FROM history_facts
    WHERE dt IS NOT NULL AND airline_iata_code IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 10
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY delay_rate) AS INTEGER) AS position
    FROM months
)
SELECT now.*, previous.position AS previous_position, year_ago.delay_rate AS year_ago_rate
FROM ranked now
LEFT JOIN ranked previous ON previous.airline_iata_code = now.airline_iata_code
    AND previous.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN ranked year_ago ON year_ago.airline_iata_code = now.airline_iata_code
    AND year_ago.month_start = now.month_start - INTERVAL 12 MONTH
