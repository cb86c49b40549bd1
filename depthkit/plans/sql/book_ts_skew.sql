-- How far each snapshot cycle's deep-book ts lies from its ticker ts, in milliseconds.
-- include: accepted
-- include: winners
-- include: snapshot_checks
WITH books AS (
  SELECT inst_id, cycle_ts, json_extract_string(body, '$.data[0].ts') AS ts_text
  FROM winners WHERE feed = 'books_full' AND json_type(body, '$.data[0]') = 'OBJECT'
),
stamped AS (
  SELECT s.inst_id, s.cycle_ts, t.ts,
         CASE WHEN regexp_full_match(b.ts_text, '-?(0|[1-9][0-9]*)') THEN TRY_CAST(b.ts_text AS BIGINT) END AS book_ts
  FROM snapshot_keys s
  JOIN ticker_ok t ON t.inst_id = s.inst_id AND t.cycle_ts = s.cycle_ts
  JOIN books b ON b.inst_id = s.inst_id AND b.cycle_ts = s.cycle_ts
)
SELECT inst_id, cycle_ts, ts, book_ts, book_ts - ts AS skew_ms FROM stamped WHERE book_ts IS NOT NULL
