-- uses: historical_base, typed_readings
-- The busiest historical station (ties: lowest id) over the 30 days ending at its latest reading day.
WITH pick AS (
    SELECT station_id, max(CAST(reading_datetime AS DATE)) AS last_day FROM historical_base
    GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
)
SELECT r.reading_id, r.measure, r.reading_datetime, r.value
FROM typed_readings r JOIN pick p ON r.station_id = p.station_id
WHERE r.reading_datetime IS NOT NULL AND CAST(r.reading_datetime AS DATE) BETWEEN p.last_day - 30 AND p.last_day
ORDER BY r.reading_datetime DESC, r.reading_id
