-- uses: serving_stations
SELECT station_type, count(*) AS station_count, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM serving_stations GROUP BY station_type
ORDER BY station_count DESC, station_type ASC NULLS LAST
