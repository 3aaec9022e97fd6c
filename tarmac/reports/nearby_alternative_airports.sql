-- Each airport's three nearest others with departures, within 150 km.
WITH rated AS (
    SELECT iata_code, point, avg(CAST(is_delayed AS INTEGER)) AS rate
    FROM located_airports LEFT JOIN history_facts ON origin_airport = iata_code
    GROUP BY ALL
),
distances AS (
    SELECT a.iata_code AS airport, b.iata_code AS alternative,
        2 * 6371 * asin(least(list_distance(a.point, b.point) / 2, 1)) AS distance_km,
        b.rate AS alternative_delay_rate, a.rate AS delay_rate
    FROM rated a JOIN rated b ON a.iata_code <> b.iata_code AND b.rate IS NOT NULL
)
SELECT airport,
    CAST(row_number() OVER (PARTITION BY airport ORDER BY distance_km, alternative) AS INTEGER)
        AS position,
    * EXCLUDE (airport)
FROM distances
WHERE distance_km <= 150
QUALIFY position <= 3
