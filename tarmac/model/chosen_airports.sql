-- One airport per code in each edition; the original register has a null edition_date.
WITH typed AS (
    SELECT edition_date, iata_code, name,
        CASE WHEN regexp_full_match(elevation_ft, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(trunc(try_cast(elevation_ft AS DOUBLE)) AS INTEGER)
        END AS elevation,
        gps_code, nullif(iso_country, '') AS iso_country, iso_region, municipality, type,
        try_cast(split_part(coordinates, ',', 1) AS FLOAT) AS longitude,
        try_cast(split_part(coordinates, ',', 2) AS FLOAT) AS latitude
    FROM (FROM raw_airports UNION ALL BY NAME FROM airport_editions)
    WHERE iata_code NOT IN ('-', '0')
)
SELECT * FROM typed
QUALIFY 1 = row_number() OVER (
    PARTITION BY edition_date, iata_code
    ORDER BY
        list_position([
            'large_airport', 'medium_airport', 'small_airport', 'heliport', 'seaplane_base', 'closed'
        ], type) NULLS FIRST,
        name NULLS FIRST, gps_code NULLS FIRST, iso_region NULLS FIRST, municipality NULLS FIRST,
        iso_country NULLS FIRST, type NULLS FIRST, elevation NULLS FIRST, longitude NULLS FIRST,
        latitude NULLS FIRST
)
