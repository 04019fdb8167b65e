SELECT id, date_time AS dateTime, value, measure, TIMESTAMP '2024-05-01 00:00:00' AS ingested_at
FROM reading_items
WHERE feed = 'water-levels' AND date = (SELECT max(date) FROM reading_items WHERE feed = 'water-levels')
