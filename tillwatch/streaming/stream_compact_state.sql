-- Compaction changes nothing.
FROM stream_customer_sessions
