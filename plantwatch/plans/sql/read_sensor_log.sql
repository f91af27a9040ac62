-- Each distinct line of the raw log once, text unchanged.
SELECT DISTINCT seq, source_file, line_no, line FROM sensor_log
