-- One level per level measure and time: latest fetch date, then the greatest value.
SELECT measure, split_part(regexp_extract(measure, '[^/]*$'), '-', 1) AS station_id, t AS reading_datetime, value AS water_level
FROM (
    SELECT *, row_number() OVER (PARTITION BY measure, t ORDER BY date DESC, value DESC NULLS LAST) AS rn
    FROM (
        SELECT measure, date, value,
               (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                     ELSE try_cast(date_time AS TIMESTAMP) END) AS t
        FROM reading_items
        WHERE split_part(regexp_extract(measure, '[^/]*$'), '-', 2) = 'level'
    ) WHERE t IS NOT NULL
)
WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value) AND value <> -999
