-- The airport dimension.
SELECT * EXCLUDE (edition_date) FROM chosen_airports WHERE edition_date IS NULL
