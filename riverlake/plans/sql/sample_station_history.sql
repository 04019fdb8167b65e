-- uses: serving_stations, serving_water_levels, typed_readings
-- The first five SingleLevel stations by id, 30 days ending at the latest day of the latest-readings feed.
WITH first5 AS (
    SELECT station_id FROM serving_stations WHERE station_type = 'SingleLevel' AND station_id <> ''
    ORDER BY station_id LIMIT 5
),
e AS (SELECT max(CAST(reading_datetime AS DATE)) AS last_day FROM serving_water_levels)
SELECT r.station_id, r.reading_id, r.measure, r.reading_datetime, r.value
FROM typed_readings r JOIN first5 f ON r.station_id = f.station_id, e
WHERE r.reading_datetime IS NOT NULL AND CAST(r.reading_datetime AS DATE) BETWEEN e.last_day - 30 AND e.last_day
ORDER BY r.station_id, r.reading_datetime DESC, r.reading_id
