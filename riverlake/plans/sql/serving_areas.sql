-- One current row per flood area: latest fetch date, then lowest label (nulls last).
SELECT area_id,
       array_to_string(list_transform(string_split(lower(trim(county, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS county,
       array_to_string(list_transform(string_split(lower(trim(river_or_sea, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS river_or_sea,
       array_to_string(list_transform(string_split(lower(trim(label, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS area_name,
       TIMESTAMP '2024-05-01 00:00:00' AS processed_at
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY area_id
               ORDER BY date DESC, label ASC NULLS LAST,
                        id, county, description, ea_area_name, flood_watch_area, fwd_code, label, lat, long,
                        notation, polygon, quick_dial_number, river_or_sea, date) AS rn
    FROM (SELECT *, trim(notation, ' ') AS area_id FROM area_items)
)
WHERE rn = 1
