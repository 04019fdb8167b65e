-- uses: gauge_levels
-- Levels of placed stations in web map tiles, each zoom computed on its own.
WITH s AS (SELECT regexp_extract(id, '[^/]*$') AS station_id, lat, long FROM station_items
           WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
           QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC, lat, long) = 1)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ** zoom * (long + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(2 ** zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS tile_y,
       count(DISTINCT station_id) AS station_count, count(*) AS level_count, avg(water_level) AS mean_level, max(water_level) AS max_level
FROM gauge_levels JOIN s USING (station_id), range(13) z(zoom)
WHERE lat BETWEEN -85 AND 85 AND long >= -180 AND long < 180
GROUP BY ALL
