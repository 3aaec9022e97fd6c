-- Counts for all combinations of airline, origin region and year.
SELECT CAST(grouping(airline_iata_code, origin_region, year) AS INTEGER) AS rolled_up,
    airline_iata_code, origin_region, year,
    count(*) AS flights, count(*) FILTER (is_delayed) AS delayed,
    count(*) FILTER (is_cancelled) AS cancelled,
    CAST(sum(if(is_delayed, delay_time, 0)) AS BIGINT) AS delay_minutes
FROM (
    SELECT *, iso_region AS origin_region, CAST(year(dt) AS INTEGER) AS year
    FROM history_facts LEFT JOIN dim_airports ON origin_airport = iata_code
)
GROUP BY CUBE (airline_iata_code, origin_region, year) HAVING count(*) > 0
