-- Per station, measure and UTC day: readings, distinct quarter-hour slots filled, coverage of 96 slots.
SELECT station_id, measure, CAST(reading_datetime AS DATE) AS reading_date, count(*) AS readings,
       count(DISTINCT CASE WHEN minute(reading_datetime) % 15 = 0 AND second(reading_datetime) = 0
                                AND epoch_us(reading_datetime) % 1000000 = 0 THEN reading_datetime END) AS filled_slots,
       count(DISTINCT CASE WHEN minute(reading_datetime) % 15 = 0 AND second(reading_datetime) = 0
                                AND epoch_us(reading_datetime) % 1000000 = 0 THEN reading_datetime END) / 96.0 AS coverage
FROM (
    SELECT id AS reading_id, measure, split_part(regexp_extract(measure, '[^/]*$'), '-', 1) AS station_id,
           (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 ELSE try_cast(date_time AS TIMESTAMP) END) AS reading_datetime
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id
                   ORDER BY date DESC, value DESC NULLS LAST, date_time DESC NULLS LAST, measure DESC NULLS LAST) AS rn
        FROM reading_items
    ) WHERE rn = 1
) WHERE reading_datetime IS NOT NULL
GROUP BY station_id, measure, CAST(reading_datetime AS DATE)
