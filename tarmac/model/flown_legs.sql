-- The operated flights between two different airports.
SELECT * FROM history_facts WHERE operated AND origin_airport <> destination_airport
