-- uses: historical_base
-- Historical readings with UTC calendar fields and the mean level over [t - 3h, t] per station.
SELECT reading_id, station_id, measure, reading_datetime, water_level,
       CAST(year(reading_datetime) AS INTEGER) AS year,
       CAST(month(reading_datetime) AS INTEGER) AS month,
       CAST(day(reading_datetime) AS INTEGER) AS day,
       CAST(hour(reading_datetime) AS INTEGER) AS hour,
       CAST(dayofweek(reading_datetime) + 1 AS INTEGER) AS dayofweek,
       avg(water_level) OVER (PARTITION BY station_id ORDER BY reading_datetime
                              RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW) AS rolling_avg_3h,
       processed_at
FROM historical_base
