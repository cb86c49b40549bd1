-- Prices whose largest level has at least 20 times the side's median volume, and the runs of
-- consecutive valid deep books of the instrument in which they do.
-- include: accepted
-- include: valid_levels
WITH medians AS (
  SELECT inst_id, cycle_ts, side, median(volume) AS med FROM valid_levels GROUP BY ALL
),
walls AS (
  SELECT inst_id, cycle_ts, side, price + 0.0 AS price, max(volume) AS volume
  FROM valid_levels JOIN medians USING (inst_id, cycle_ts, side)
  WHERE volume > 0 AND volume >= 20.0 * med GROUP BY ALL
),
numbers AS (
  SELECT inst_id, cycle_ts, row_number() OVER (PARTITION BY inst_id ORDER BY cycle_ts) AS n FROM valid_books
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY inst_id, side, price ORDER BY n) AS run
  FROM walls JOIN numbers USING (inst_id, cycle_ts)
)
SELECT inst_id, side, price, min(cycle_ts) AS first_cycle, max(cycle_ts) AS last_cycle,
       count(*) AS books, max(volume) AS max_volume
FROM runs GROUP BY inst_id, side, price, run
