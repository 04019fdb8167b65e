-- One current row per station: latest fetch date, then lowest label (nulls last), then lowest lat;
-- remaining ties go to the lowest row in column order (ascending, nulls last).
SELECT station_id,
       array_to_string(list_transform(string_split(lower(trim(label, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS station_name,
       regexp_extract(list_filter(type, lambda t: regexp_extract(t, '[^/]*$') IN ('SingleLevel', 'MultiTraceLevel', 'Coastal', 'Groundwater', 'Meteorological'))[1], '[^/]*$') AS station_type,
       array_to_string(list_transform(string_split(lower(trim(river_name, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS river_name,
       array_to_string(list_transform(string_split(lower(trim(town, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS town,
       lat AS latitude,
       long AS longitude,
       TIMESTAMP '2024-05-01 00:00:00' AS processed_at
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY station_id
               ORDER BY date DESC, label ASC NULLS LAST, lat ASC NULLS LAST,
                        id, rloi_id, catchment_name, date_opened, easting, label, lat, long, northing, notation,
                        river_name, station_reference, status, town, wiski_id, type, date) AS rn
    FROM (SELECT *, regexp_extract(id, '[^/]*$') AS station_id FROM station_items)
)
WHERE rn = 1
