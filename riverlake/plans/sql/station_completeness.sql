-- uses: serving_stations
SELECT count(DISTINCT station_type) AS unique_station_types,
       count(DISTINCT CASE WHEN latitude IS NOT NULL THEN 1 END) AS stations_with_coords,
       count(DISTINCT CASE WHEN river_name IS NOT NULL THEN 1 END) AS stations_with_river,
       count(latitude) AS coords_count, count(river_name) AS river_count,
       min(processed_at) AS first_processed, max(processed_at) AS last_processed
FROM serving_stations
