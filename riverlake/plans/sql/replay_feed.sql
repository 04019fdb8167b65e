-- Every record once.
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_timestamp, payload FROM feed_messages
