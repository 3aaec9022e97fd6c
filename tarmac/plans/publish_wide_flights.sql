-- Every flight with its airline, airports and calendar periods.
SELECT pk, dt, airline_iata_code, origin_airport, destination_airport, delay_time, is_cancelled,
    main_delay_reason, airline.name AS airline_name, airline.active AS airline_active,
    a.name AS origin_name, a.iso_country AS origin_country,
    b.name AS destination_name, b.iso_country AS destination_country,
    CAST(year(dt) AS INTEGER) AS year, CAST((month(dt) + 5) // 6 AS INTEGER) AS semester,
    CAST(quarter(dt) AS INTEGER) AS quarter
FROM history_facts
LEFT JOIN dim_airlines airline ON airline_iata_code = airline.iata_code
LEFT JOIN dim_airports a ON origin_airport = a.iata_code
LEFT JOIN dim_airports b ON destination_airport = b.iata_code
