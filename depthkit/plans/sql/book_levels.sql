-- The first 25 levels of each side of each cycle's winning top book: price and
-- quantity (elements 0 and 1) and num_orders (element 3); unconvertible values are null.
-- include: accepted
-- include: winners
WITH sides AS (
  SELECT inst_id, cycle_ts, 'ask' AS side, CAST(json_extract(body, '$.data[0].asks') AS JSON[]) AS arr
  FROM winners WHERE feed = 'order_book' AND json_type(body, '$.data[0].asks') = 'ARRAY'
  UNION ALL
  SELECT inst_id, cycle_ts, 'bid', CAST(json_extract(body, '$.data[0].bids') AS JSON[])
  FROM winners WHERE feed = 'order_book' AND json_type(body, '$.data[0].bids') = 'ARRAY'
),
lv AS (
  SELECT inst_id, cycle_ts, side, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS lvl FROM sides
)
SELECT inst_id, cycle_ts, side, CAST(pos AS BIGINT) AS pos,
       CASE WHEN regexp_full_match(json_extract_string(lvl, '$[0]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(lvl, '$[0]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(lvl, '$[0]') AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(json_extract_string(lvl, '$[1]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(lvl, '$[1]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(lvl, '$[1]') AS DOUBLE) END AS quantity,
       CASE WHEN regexp_full_match(json_extract_string(lvl, '$[3]'), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(json_extract_string(lvl, '$[3]') AS BIGINT) END AS num_orders
FROM lv WHERE pos < 25
