-- Each airline's delayed flights against those expected from its routes and months.
WITH expected AS (
    SELECT *, avg(CAST(is_delayed AS INTEGER))
        OVER (PARTITION BY origin_airport, destination_airport, month_start) AS expectation
    FROM history_facts
    WHERE COLUMNS(['dt', 'airline_iata_code', 'origin_airport', 'destination_airport']) IS NOT NULL
)
SELECT airline_iata_code, count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    sum(expectation) AS expected_delayed, delayed / nullif(expected_delayed, 0) AS delay_index
FROM expected
GROUP BY airline_iata_code
