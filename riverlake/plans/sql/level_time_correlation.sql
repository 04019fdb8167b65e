-- uses: serving_historical_readings
WITH r AS (
    SELECT water_level AS value, CAST(hour AS DOUBLE) AS hour, CAST(dayofweek AS DOUBLE) AS dayofweek,
           CAST(day AS DOUBLE) AS day, CAST(month AS DOUBLE) AS month
    FROM serving_historical_readings
    WHERE station_id = (SELECT station_id FROM serving_historical_readings GROUP BY station_id
                        ORDER BY count(*) DESC, station_id LIMIT 1)
),
pairs AS (
    SELECT x.v AS var_x, y.v AS var_y FROM (VALUES ('value'), ('hour'), ('dayofweek'), ('day'), ('month')) x(v),
                                           (VALUES ('value'), ('hour'), ('dayofweek'), ('day'), ('month')) y(v)
),
long AS (
    SELECT p.var_x, p.var_y,
           CASE p.var_x WHEN 'value' THEN r.value WHEN 'hour' THEN r.hour WHEN 'dayofweek' THEN r.dayofweek
                        WHEN 'day' THEN r.day ELSE r.month END AS xv,
           CASE p.var_y WHEN 'value' THEN r.value WHEN 'hour' THEN r.hour WHEN 'dayofweek' THEN r.dayofweek
                        WHEN 'day' THEN r.day ELSE r.month END AS yv
    FROM pairs p, r
)
SELECT var_x, var_y,
       CASE WHEN count(xv * 0 + yv) < 2 OR stddev_samp(CASE WHEN yv IS NOT NULL THEN xv END) = 0
                 OR stddev_samp(CASE WHEN xv IS NOT NULL THEN yv END) = 0 THEN NULL
            WHEN var_x = var_y THEN 1.0
            ELSE corr(xv, yv) END AS correlation
FROM long GROUP BY var_x, var_y
