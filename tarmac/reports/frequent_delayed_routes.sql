-- The routes with at least a five-hundredth of all delayed flights.
SELECT origin_airport, destination_airport, count(*) AS delayed,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_delayed
FROM history_facts
WHERE is_delayed AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
QUALIFY 500 * delayed >= total_delayed
