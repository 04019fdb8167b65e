-- Distinct stations with a reading on each day, and in the 7 and 30 days that end with it.
WITH s AS (
    SELECT DISTINCT split_part(regexp_extract(measure, '[^/]*$'), '-', 1) AS station_id, CAST(
           (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 ELSE try_cast(date_time AS TIMESTAMP) END) AS DATE) AS day
    FROM reading_items)
SELECT d.day, count(DISTINCT station_id) FILTER (s.day = d.day) AS stations_1d, count(DISTINCT station_id) FILTER (s.day > d.day - 7) AS stations_7d,
       count(DISTINCT station_id) AS stations_30d
FROM (SELECT DISTINCT day FROM s WHERE day IS NOT NULL) d JOIN s ON s.day <= d.day AND s.day > d.day - 30
GROUP BY d.day
