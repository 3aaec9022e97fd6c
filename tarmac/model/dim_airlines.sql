-- The airline dimension.
SELECT * EXCLUDE (edition_date) FROM chosen_airlines WHERE edition_date IS NULL
