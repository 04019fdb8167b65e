SELECT date_time AS dateTime, measure, id AS reading_id, value, TIMESTAMP '2024-05-01 00:00:00' AS ingested_at
FROM reading_items
WHERE feed = 'historical-readings' AND date = (SELECT max(date) FROM reading_items WHERE feed = 'historical-readings')
