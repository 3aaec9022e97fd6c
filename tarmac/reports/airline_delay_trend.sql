-- Each airline's least-squares trend of departure delay.
SELECT * EXCLUDE (slope), if(abs(slope) <= 1e-9, 0, slope) AS minutes_per_year
FROM (
    SELECT airline_iata_code, count(*) AS flights, count(DISTINCT dt) AS days,
        avg(delay_time) AS mean_delay, 365 * regr_slope(delay_time, dt - DATE '2016-01-01') AS slope
    FROM history_facts
    WHERE operated AND COLUMNS(['dt', 'airline_iata_code', 'delay_time']) IS NOT NULL
    GROUP BY ALL
)
WHERE days >= 30
