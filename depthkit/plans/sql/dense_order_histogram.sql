-- Number of levels per order count from 0 to the side's largest count, empty bins
-- included, per side of each valid deep book.
-- include: accepted
-- include: valid_levels
WITH hist AS (
  SELECT inst_id, cycle_ts, side, cnt, count(*) AS n FROM valid_levels GROUP BY ALL
),
tops AS (
  SELECT inst_id, cycle_ts, side, max(cnt) AS top FROM hist GROUP BY ALL
),
bins AS (
  SELECT inst_id, cycle_ts, side, unnest(range(0, top + 1)) AS cnt FROM tops
)
SELECT b.inst_id, b.cycle_ts, b.side, CAST(b.cnt AS BIGINT) AS cnt, coalesce(h.n, 0) AS n_levels
FROM bins b LEFT JOIN hist h USING (inst_id, cycle_ts, side, cnt)
