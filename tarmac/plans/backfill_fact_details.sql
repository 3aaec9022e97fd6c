-- Each flight with its detail.
SELECT pk, dt, origin_airport, destination_airport, delay_time, is_cancelled, tail_number,
    is_diverted, detail_batch_date
FROM detailed_facts
