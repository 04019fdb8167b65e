SELECT 'feed_messages' AS table_name, (SELECT count(*) FROM feed_messages) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM feed_messages)) AS distinct_keys,
       (SELECT count(*) FROM feed_messages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_messages)) AS duplicate_rows
UNION ALL SELECT 'station_items', (SELECT count(*) FROM station_items), (SELECT count(DISTINCT id) FROM station_items),
       (SELECT count(*) FROM station_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM station_items))
UNION ALL SELECT 'area_items', (SELECT count(*) FROM area_items), (SELECT count(DISTINCT id) FROM area_items),
       (SELECT count(*) FROM area_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM area_items))
UNION ALL SELECT 'warning_items', (SELECT count(*) FROM warning_items), (SELECT count(DISTINCT id) FROM warning_items),
       (SELECT count(*) FROM warning_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM warning_items))
UNION ALL SELECT 'reading_items', (SELECT count(*) FROM reading_items), (SELECT count(DISTINCT id) FROM reading_items),
       (SELECT count(*) FROM reading_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reading_items))
