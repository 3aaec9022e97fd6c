-- Nearest-rank percentiles of each route's departure delays.
SELECT origin_airport, destination_airport, len(delays) AS flights,
    delays[(50 * flights + 99) // 100] AS p50, delays[(90 * flights + 99) // 100] AS p90,
    delays[(99 * flights + 99) // 100] AS p99, delays[flights] AS max_delay
FROM (
    SELECT origin_airport, destination_airport, list(delay_time ORDER BY delay_time) AS delays
    FROM history_facts
    WHERE operated AND COLUMNS(['origin_airport', 'destination_airport', 'delay_time']) IS NOT NULL
    GROUP BY ALL
)
