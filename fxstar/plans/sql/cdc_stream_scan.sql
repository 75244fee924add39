-- Each landed record once: copies of a (topic, partition, offset) are identical rows.
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value FROM rate_changes
