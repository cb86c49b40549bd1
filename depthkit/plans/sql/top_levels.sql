-- Levels per side of each cycle's winning top book, and how many of them the first
-- 25 keep.
-- include: accepted
-- include: winners
WITH sides AS (
  SELECT inst_id, cycle_ts, 'ask' AS side, json_array_length(body, '$.data[0].asks') AS n
  FROM winners WHERE feed = 'order_book' AND json_type(body, '$.data[0].asks') = 'ARRAY'
  UNION ALL
  SELECT inst_id, cycle_ts, 'bid', json_array_length(body, '$.data[0].bids')
  FROM winners WHERE feed = 'order_book' AND json_type(body, '$.data[0].bids') = 'ARRAY'
)
SELECT inst_id, cycle_ts, side, CAST(n AS BIGINT) AS n_raw, CAST(least(25, n) AS BIGINT) AS n_kept
FROM sides
