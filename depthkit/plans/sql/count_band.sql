-- Narrowest range of order-count values covering 75% of a side's levels, found by
-- trying every pair of count values present on the side; ties take the smaller start.
-- include: accepted
-- include: valid_levels
WITH hist AS (
  SELECT inst_id, cycle_ts, side, cnt, count(*) AS n FROM valid_levels GROUP BY ALL
),
cum AS (
  SELECT *, sum(n) OVER (PARTITION BY inst_id, cycle_ts, side ORDER BY cnt) AS upto,
         sum(n) OVER (PARTITION BY inst_id, cycle_ts, side) AS total
  FROM hist
),
pairs AS (
  SELECT a.inst_id, a.cycle_ts, a.side, a.cnt AS lo, b.cnt AS hi
  FROM cum a JOIN cum b
    ON a.inst_id = b.inst_id AND a.cycle_ts = b.cycle_ts AND a.side = b.side AND a.cnt <= b.cnt
   AND (b.upto - a.upto + a.n) >= 0.75 * a.total
)
SELECT inst_id, cycle_ts, side, arg_min(lo, (hi - lo, lo)) AS "min", arg_min(hi, (hi - lo, lo)) AS "max"
FROM pairs GROUP BY ALL
