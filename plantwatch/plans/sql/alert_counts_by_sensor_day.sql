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
scanned AS (
    SELECT sensor_id, ts, seq, value, value_text,
           count(value) OVER w AS n_before,
           sum(value) OVER w AS sum_before
    FROM temperatures
    WINDOW w AS (PARTITION BY sensor_id, CAST(ts AS DATE) ORDER BY ts, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pairs AS (
    SELECT sensor_id, ts, seq, unnest(string_split(payload, ',')) AS pair
    FROM classified
    WHERE outcome = 'accepted' AND kind = 'oil'
),
metrics AS (
    SELECT sensor_id, ts, seq, split_part(pair, ':', 1) AS metric,
           TRY_CAST(split_part(pair, ':', 2) AS DECIMAL(18, 6)) AS value,
           split_part(pair, ':', 2) AS value_text
    FROM pairs
    WHERE split_part(pair, ':', 1) IN ('AB', 'AE', 'CE')
),
following AS (
    SELECT *,
           lead(ts, 1) OVER w AS ts1, lead(seq, 1) OVER w AS seq1,
           lead(value, 1) OVER w AS value1, lead(value_text, 1) OVER w AS text1,
           lead(ts, 2) OVER w AS ts2, lead(seq, 2) OVER w AS seq2,
           lead(value, 2) OVER w AS value2, lead(value_text, 2) OVER w AS text2
    FROM metrics
    WINDOW w AS (PARTITION BY sensor_id, metric ORDER BY ts, seq)
),
matches AS (
    -- Both of the next two values exceed the anchor by more than 10 percent, in decimals.
    SELECT * FROM following
    WHERE seq2 IS NOT NULL AND value1 > value * 1.10 AND value2 > value * 1.10
),
alerts AS (
    -- Deviation alerts, decided exactly in decimals: |value * n - sum| > 5 * n.
    SELECT sensor_id, ts, seq, 'deviation' AS rule, CAST(NULL AS VARCHAR) AS metric,
           CAST(value AS DOUBLE) AS value, value_text,
           CAST(sum_before AS DOUBLE) / n_before AS baseline,
           CASE WHEN value * n_before - sum_before > 0 THEN 'high' ELSE 'low' END AS direction,
           CAST(NULL AS INTEGER) AS ordinal, CAST(NULL AS BIGINT) AS anchor_seq, seq AS emit_seq
    FROM scanned
    WHERE n_before > 0 AND abs(value * n_before - sum_before) > 5 * n_before
    UNION ALL
    -- Rise alerts: both of the next two values above the anchor by more than 10 percent.
    SELECT sensor_id, ts1 AS ts, seq1 AS seq, 'rise' AS rule, metric, CAST(value1 AS DOUBLE) AS value,
           text1 AS value_text, CAST(value AS DOUBLE) AS baseline, 'high' AS direction, 1 AS ordinal,
           seq AS anchor_seq, seq2 AS emit_seq
    FROM matches
    UNION ALL
    SELECT sensor_id, ts2, seq2, 'rise', metric, CAST(value2 AS DOUBLE), text2, CAST(value AS DOUBLE),
           'high', 2, seq, seq2
    FROM matches
)
SELECT CAST(ts AS DATE) AS day, sensor_id, rule, metric, count(*) AS n
FROM alerts
GROUP BY CAST(ts AS DATE), sensor_id, rule, metric
