-- uses: gauge_levels, gauge_thresholds
-- Longest runs of levels at or above the threshold, in time order.
SELECT measure, station_id, min(reading_datetime) AS event_start, max(reading_datetime) AS event_end, count(*) AS level_count,
       max(water_level) AS peak_level, arg_max(reading_datetime, (water_level, -epoch_us(reading_datetime))) AS peak_time,
       any_value(threshold) AS threshold
FROM (
    SELECT *, sum((water_level < threshold)::INT) OVER (PARTITION BY measure ORDER BY reading_datetime) AS run
    FROM gauge_levels JOIN gauge_thresholds USING (measure)
)
WHERE water_level >= threshold
GROUP BY measure, station_id, run
