-- The typed rows of raw_flights.
SELECT * FROM typed_flights WHERE feed = 'history'
