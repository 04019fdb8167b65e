-- uses: register_dates
-- Every register version: per station the latest row dated on or before d_k.
SELECT station_id, array_to_string(list_transform(string_split(lower(trim(label, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS station_name, array_to_string(list_transform(string_split(lower(trim(river_name, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS river_name, array_to_string(list_transform(string_split(lower(trim(town, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS town,
       trim(status, ' ') AS status, lat AS latitude, long AS longitude, k AS _version
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY k, station_id
               ORDER BY date DESC, label ASC NULLS LAST, lat ASC NULLS LAST,
                        id, rloi_id, catchment_name, date_opened, easting, label, lat, long, northing, notation,
                        river_name, station_reference, status, town, wiski_id, type, date) AS rn
    FROM (SELECT s.*, regexp_extract(s.id, '[^/]*$') AS station_id, v.k
          FROM station_items s JOIN register_dates v ON s.date <= v.d)
)
WHERE rn = 1
