-- Each distinct feed record with its outcome: every field loses white space
-- (space, tab, CR, LF) at both ends; a null field is missing_field, tested
-- first; then kind from the id, bad_time, and the number and pair tests as
-- for log lines, in that order.
WITH merged AS (
    SELECT DISTINCT 'temperature_feed' AS feed, seq, sensor_id, sensor_time, value AS payload
    FROM temperature_feed
    UNION ALL
    SELECT DISTINCT 'oil_feed' AS feed, seq, sensor_id, sensor_time, payload FROM oil_feed
),
trimmed AS (
    SELECT *,
           trim(sensor_id, ' ' || chr(9) || chr(13) || chr(10)) AS id_text,
           trim(sensor_time, ' ' || chr(9) || chr(13) || chr(10)) AS time_text,
           trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS value_text
    FROM merged
),
typed AS (
    SELECT *,
           CASE WHEN starts_with(id_text, 'T') THEN 'temperature'
                WHEN starts_with(id_text, 'Q') THEN 'oil' END AS kind,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
           string_split(value_text, ',') AS pairs
    FROM trimmed
),
classified AS (
    SELECT *,
           CASE
               WHEN id_text IS NULL OR time_text IS NULL OR value_text IS NULL THEN 'missing_field'
               WHEN kind IS NULL THEN 'unknown_kind'
               WHEN ts IS NULL THEN 'bad_time'
               WHEN kind = 'temperature' AND NOT regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?')
                   THEN 'bad_number'
               WHEN kind = 'oil' AND len(list_filter(pairs, lambda p: length(p) - length(replace(p, ':', '')) <> 1)) > 0
                   THEN 'bad_pair'
               WHEN kind = 'oil' AND len(list_filter(pairs, lambda p: NOT regexp_full_match(split_part(p, ':', 2), '[+-]?[0-9]+(\.[0-9]+)?'))) > 0
                   THEN 'bad_number'
               WHEN kind = 'oil' AND len(list_distinct(list_transform(pairs, lambda p: split_part(p, ':', 1)))) < len(pairs)
                   THEN 'repeated_metric'
               ELSE 'accepted'
           END AS outcome
    FROM typed
)
SELECT feed, seq, sensor_id, sensor_time, payload, outcome AS reason
FROM classified
WHERE outcome <> 'accepted'
