-- uses: gauge_levels
-- The lag of 0 to 23 hours with the highest correlation for each ordered pair of gauges on a river.
WITH h AS (SELECT measure, station_id, date_trunc('hour', reading_datetime) AS h, avg(water_level) AS v FROM gauge_levels GROUP BY ALL),
     r AS (SELECT regexp_extract(id, '[^/]*$') AS station_id, date, trim(regexp_replace(lower(river_name), '\s+', ' ', 'g')) AS river FROM station_items),
     s AS (SELECT DISTINCT station_id, river FROM r WHERE river <> '' AND date = (SELECT max(date) FROM r x WHERE x.station_id = r.station_id)),
     m AS (SELECT DISTINCT measure, station_id, river FROM h JOIN s USING (station_id)),
     p AS (SELECT DISTINCT a.measure AS leading_measure, b.measure AS following_measure FROM m a JOIN m b USING (river) WHERE a.station_id <> b.station_id),
     l AS (SELECT leading_measure, following_measure, CAST(date_diff('hour', a.h, b.h) AS INTEGER) AS lag_hours, corr(a.v, b.v) AS correlation, count(*) AS pair_count
           FROM p JOIN h a ON a.measure = leading_measure JOIN h b ON b.measure = following_measure AND b.h >= a.h AND b.h < a.h + INTERVAL 24 HOUR
           GROUP BY ALL HAVING count(*) >= 24 AND max(a.v) - min(a.v) > 1e-9 AND max(b.v) - min(b.v) > 1e-9)
SELECT * FROM (SELECT * FROM l QUALIFY correlation >= max(correlation) OVER (PARTITION BY leading_measure, following_measure) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY leading_measure, following_measure ORDER BY lag_hours) = 1
