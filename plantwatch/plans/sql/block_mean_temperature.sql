-- Each distinct log line with its outcome, following the ingest rules:
-- drop a leading U+FEFF, white space (space, tab, CR, LF) at both ends, then
-- one trailing ';'; split at the first two commas; the first failing test
-- decides, in the order too_few_fields, unknown_kind, bad_time, then
-- bad_number for temperatures or bad_pair, bad_number, repeated_metric for oil.
WITH lines AS (
    SELECT DISTINCT seq, source_file, line_no, line FROM sensor_log
),
stripped AS (
    SELECT *, trim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                   ' ' || chr(9) || chr(13) || chr(10)) AS text
    FROM lines
),
bodies AS (
    SELECT *, CASE WHEN ends_with(text, ';') THEN left(text, length(text) - 1) ELSE text END AS body
    FROM stripped
),
fields AS (
    SELECT *, instr(body, ',') AS c1,
           instr(substr(body, instr(body, ',') + 1), ',') AS c2
    FROM bodies
),
parsed AS (
    SELECT *,
           substr(body, 1, c1 - 1) AS sensor_id,
           substr(body, c1 + 1, c2 - 1) AS time_text,
           substr(body, c1 + c2 + 1) AS payload
    FROM fields
),
typed AS (
    SELECT *,
           CASE WHEN starts_with(sensor_id, 'T') THEN 'temperature'
                WHEN starts_with(sensor_id, 'Q') THEN 'oil' END AS kind,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
           string_split(payload, ',') AS pairs
    FROM parsed
),
classified AS (
    SELECT seq, source_file, line_no, line, sensor_id, kind, ts, payload,
           CASE
               WHEN body = '' THEN 'blank'
               WHEN c1 = 0 OR c2 = 0 THEN 'too_few_fields'
               WHEN kind IS NULL THEN 'unknown_kind'
               WHEN ts IS NULL THEN 'bad_time'
               WHEN kind = 'temperature' AND NOT regexp_full_match(payload, '[+-]?[0-9]+(\.[0-9]+)?')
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
),
temperatures AS (
    SELECT sensor_id, ts, seq, TRY_CAST(payload AS DECIMAL(18, 6)) AS value, payload AS value_text
    FROM classified
    WHERE outcome = 'accepted' AND kind = 'temperature'
),
numbered AS (
    -- Each sensor's readings in arrival order, cut into blocks of three.
    SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 3 AS block,
           (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) % 3 + 1 AS pos
    FROM temperatures
),
block_means AS (
    SELECT sensor_id, block,
           max(CASE WHEN pos = 3 THEN ts END) AS ts,
           max(CASE WHEN pos = 3 THEN seq END) AS seq,
           CAST(sum(value) AS DOUBLE) / 3 AS mean,
           max(CASE WHEN pos = 3 THEN value END) AS last_value,
           max(CASE WHEN pos = 3 THEN value_text END) AS value_text
    FROM numbered
    GROUP BY sensor_id, block
    HAVING count(*) = 3
)
SELECT sensor_id, block, ts, seq, mean, last_value, value_text FROM block_means
