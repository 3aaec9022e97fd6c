-- The airports with valid coordinates, as points on the unit sphere.
SELECT iata_code, [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS point
FROM (
    SELECT iata_code, radians(CAST(longitude AS DOUBLE)) AS lon,
        radians(CAST(latitude AS DOUBLE)) AS lat
    FROM dim_airports
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
)
