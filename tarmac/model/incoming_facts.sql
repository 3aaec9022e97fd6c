-- The typed rows of incoming_flights.
SELECT * FROM typed_flights WHERE feed = 'incoming'
