-- Lenient and strict checks of each winning deep book that has a data[0] record.
-- include: accepted
-- include: valid_levels
WITH books AS (
  SELECT inst_id, cycle_ts FROM book_winner WHERE json_type(body, '$.data[0]') = 'OBJECT'
),
per_book AS (
  SELECT inst_id, cycle_ts,
         count(*) FILTER (WHERE side = 'ask') AS n_ask,
         count(*) FILTER (WHERE side = 'bid') AS n_bid,
         bool_and(coalesce(width >= 3 AND isfinite(price) AND price >= 0
                           AND isfinite(volume) AND volume >= 0 AND cnt >= 0, false)) AS levels_ok,
         bool_and(width = 3) AS all_three
  FROM typed_levels GROUP BY ALL
)
SELECT b.inst_id, b.cycle_ts,
       coalesce(p.n_ask > 0 AND p.n_bid > 0 AND p.levels_ok, false) AS lenient,
       coalesce(p.n_ask > 0 AND p.n_bid > 0 AND p.levels_ok AND p.all_three, false) AS strict
FROM books b LEFT JOIN per_book p USING (inst_id, cycle_ts)
