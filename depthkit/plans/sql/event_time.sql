-- UTC date and time-of-day text of each winning ticker's millisecond timestamp.
-- include: accepted
-- include: winners
WITH stamps AS (
  SELECT inst_id, cycle_ts, json_extract_string(body, '$.data[0].ts') AS ts_text
  FROM winners WHERE feed = 'ticker'
),
typed AS (
  SELECT inst_id, cycle_ts, TRY_CAST(ts_text AS BIGINT) AS ts
  FROM stamps WHERE regexp_full_match(ts_text, '-?(0|[1-9][0-9]*)')
)
SELECT inst_id, cycle_ts, ts,
       strftime(epoch_ms(ts), '%Y-%m-%d') AS date, strftime(epoch_ms(ts), '%H:%M:%S') AS time
FROM typed WHERE ts IS NOT NULL
