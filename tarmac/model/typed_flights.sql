-- Every delivered flight, typed, with its verbatim text and everything derived from one row.
WITH delivered AS (
    SELECT 'history' AS feed, batch_date, nullif(COLUMNS(* EXCLUDE (batch_date)), '') AS '\0'
    FROM raw_flights
    UNION ALL
    SELECT 'incoming', batch_date, nullif(COLUMNS(* EXCLUDE (batch_date)), '')
    FROM incoming_flights
),
parsed AS (
    SELECT feed, batch_date, op_carrier, origin, dest, cancellation_code,
        [*COLUMNS(* EXCLUDE (feed, batch_date))] AS text,
        regexp_extract(
            trim(fl_date, ' '), '(?s)^(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$', ['y', 'm', 'd']
        ) AS ymd,
        CASE WHEN regexp_full_match(
            COLUMNS('_num$|_time$|_delay$|^wheels|^cancelled$'), ' *[+-]?(\d+\.?\d*|\.\d+) *'
        ) THEN try_cast(
            trunc(try_cast(COLUMNS('_num$|_time$|_delay$|^wheels|^cancelled$') AS DOUBLE)) AS INTEGER
        ) END
    FROM delivered
),
clocked AS (
    SELECT *,
        try_cast(
            nullif(ymd.y, '0000') || '-' || coalesce(nullif(ymd.m, ''), '1') || '-'
            || coalesce(nullif(ymd.d, ''), '1') AS DATE
        ) AS dt,
        [crs_dep_time, dep_time, crs_arr_time, arr_time, wheels_off, wheels_on] AS clocks,
        [printf('%04d', n)[:2] || ':' || printf('%04d', n)[3:] FOR n IN clocks] AS texts,
        [
            CASE WHEN n BETWEEN 0 AND 2400 AND n % 100 < 60 THEN n // 100 * 60 + n % 100 END
            FOR n IN clocks
        ] AS minutes,
        greatest(carrier_delay, weather_delay, nas_delay, security_delay) AS top_cause
    FROM parsed
)
SELECT feed, batch_date, text, dt,
    coalesce(CAST(dt AS VARCHAR), '-') || coalesce(texts[1], '-') || coalesce(op_carrier, '-')
        || coalesce(CAST(op_carrier_fl_num AS VARCHAR), '-') AS pk,
    op_carrier AS airline_iata_code, op_carrier_fl_num AS flight_number,
    origin AS origin_airport, dest AS destination_airport,
    texts[1] AS crs_departure_time, texts[2] AS departure_time, texts[3] AS crs_arrival_time,
    texts[4] AS arrival_time, texts[5] AS wheels_off_time, texts[6] AS wheels_on_time,
    minutes[1] AS crs_departure_minute, minutes[2] AS departure_minute,
    minutes[3] AS crs_arrival_minute, minutes[4] AS arrival_minute,
    minutes[5] AS wheels_off_minute, minutes[6] AS wheels_on_minute,
    air_time, crs_elapsed_time, actual_elapsed_time, dep_delay AS delay_time,
    (dep_delay > 0) IS TRUE AS is_delayed,
    (carrier_delay > 0) IS TRUE AS delay_is_carrier,
    CASE nullif(top_cause, 0)
        WHEN carrier_delay THEN 'carrier' WHEN weather_delay THEN 'weather'
        WHEN nas_delay THEN 'nas' WHEN security_delay THEN 'security'
    END AS main_delay_reason,
    cancelled = 1 AS is_cancelled,
    cancellation_code,
    (cancelled = 1) IS NOT TRUE AS operated,
    CAST(date_trunc('month', dt) AS DATE) AS month_start,
    minutes[1] // 60 % 24 AS planned_hour,
    CAST(dep_delay AS BIGINT) + actual_elapsed_time - crs_elapsed_time AS arrival_delay,
    dt + to_minutes(minutes[1]) AS planned_departure,
    dt + to_minutes(minutes[3] + 1440 * CAST(
        ceil((CAST(crs_elapsed_time AS BIGINT) + minutes[1] - minutes[3] - 720) / 1440) AS BIGINT
    )) AS planned_arrival
FROM clocked
