-- uses: ml_features, serving_areas, serving_warnings
WITH counties AS (SELECT * FROM serving_areas WHERE county IS NOT NULL),
high AS (
    SELECT c.county, CAST(f.reading_datetime AS DATE) AS day, count(DISTINCT f.station_id) AS high_risk_stations
    FROM ml_features f JOIN (SELECT DISTINCT county, river_or_sea FROM counties) c ON f.river_name = c.river_or_sea
    WHERE f.risk_level = 'HIGH' GROUP BY 1, 2
),
raised AS (
    SELECT c.county, CAST(w.time_raised AS DATE) AS day, count(DISTINCT (w.warning_id, w.time_raised)) AS warnings_raised
    FROM serving_warnings w JOIN counties c ON w.flood_area_id = c.area_id
    WHERE w.time_raised IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(h.county, r.county) AS county, coalesce(h.day, r.day) AS day,
       coalesce(h.high_risk_stations, 0) AS high_risk_stations, coalesce(r.warnings_raised, 0) AS warnings_raised
FROM high h FULL OUTER JOIN raised r ON h.county = r.county AND h.day = r.day
