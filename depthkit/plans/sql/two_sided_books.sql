-- Winning deep books with both sides non-empty, and their depths.
-- include: accepted
WITH w AS (
  SELECT inst_id, cycle_ts, arg_max(body, (fetched_at, fetch_id)) AS body
  FROM accepted WHERE feed = 'books_full' GROUP BY inst_id, cycle_ts
),
d AS (
  SELECT inst_id, cycle_ts,
         json_array_length(json_extract(body, '$.data[0].asks')) AS n_ask,
         json_array_length(json_extract(body, '$.data[0].bids')) AS n_bid
  FROM w
)
SELECT inst_id, cycle_ts, CAST(n_ask AS BIGINT) AS n_ask, CAST(n_bid AS BIGINT) AS n_bid
FROM d WHERE n_ask > 0 AND n_bid > 0
