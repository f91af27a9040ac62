-- Both feeds as one, every row kept, tagged with the feed it came from.
SELECT 'temperature_feed' AS feed, seq, sensor_id, sensor_time, value AS payload FROM temperature_feed
UNION ALL
SELECT 'oil_feed' AS feed, seq, sensor_id, sensor_time, payload FROM oil_feed
