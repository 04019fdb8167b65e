-- Stations whose latest rows name the same river as the latest rows of an area.
WITH a AS (SELECT trim(notation, ' ') AS warning_id, date, trim(regexp_replace(lower(river_or_sea), '\s+', ' ', 'g')) AS river FROM area_items),
     s AS (SELECT regexp_extract(id, '[^/]*$') AS station_id, date, trim(regexp_replace(lower(river_name), '\s+', ' ', 'g')) AS river FROM station_items)
SELECT DISTINCT warning_id, station_id FROM a JOIN s USING (river)
WHERE river <> '' AND a.date = (SELECT max(date) FROM a x WHERE x.warning_id = a.warning_id)
  AND s.date = (SELECT max(date) FROM s x WHERE x.station_id = s.station_id)
