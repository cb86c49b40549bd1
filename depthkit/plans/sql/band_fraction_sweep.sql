-- Shortest volume bands of each side of each valid deep book at the coverage
-- fractions 0.5, 0.75, 0.9 and 1.0, as prices; [0, 0] when the side holds no volume.
-- include: accepted
-- include: valid_levels
-- include: volume_bands
WITH fractions AS (
  SELECT CAST(f AS DECIMAL(3, 2)) AS f FROM (VALUES (0.5), (0.75), (0.9), (1.0)) v(f)
),
sweep_ends AS (
  SELECT s.inst_id, s.cycle_ts, s.side, f.f AS fraction, s.pos AS r, s.c - f.f * s.total AS need
  FROM sums s, fractions f
),
sweep_left AS (
  SELECT e.inst_id, e.cycle_ts, e.side, e.fraction, e.r, s.l
  FROM sweep_ends e ASOF JOIN band_starts s
    ON e.inst_id = s.inst_id AND e.cycle_ts = s.cycle_ts AND e.side = s.side AND e.need >= s.b
),
sweep_tight AS (
  SELECT inst_id, cycle_ts, side, fraction, arg_min(l, (r - l, l)) AS l, arg_min(r, (r - l, l)) AS r
  FROM sweep_left GROUP BY ALL
),
sweep_bands AS (
  SELECT t.inst_id, t.cycle_ts, t.side, f.f AS fraction,
         CASE WHEN t.total = 0 THEN 0 ELSE b.l END AS l,
         CASE WHEN t.total = 0 THEN 0 ELSE b.r END AS r
  FROM side_totals t CROSS JOIN fractions f
  LEFT JOIN sweep_tight b
    ON b.inst_id = t.inst_id AND b.cycle_ts = t.cycle_ts AND b.side = t.side AND b.fraction = f.f
)
SELECT b.inst_id, b.cycle_ts, b.side, CAST(b.fraction AS DOUBLE) AS fraction,
       CASE WHEN b.side = 'ask' THEN pl.price ELSE pr.price END AS "min",
       CASE WHEN b.side = 'ask' THEN pr.price ELSE pl.price END AS "max"
FROM sweep_bands b
JOIN weights pl ON pl.inst_id = b.inst_id AND pl.cycle_ts = b.cycle_ts AND pl.side = b.side AND pl.pos = b.l
JOIN weights pr ON pr.inst_id = b.inst_id AND pr.cycle_ts = b.cycle_ts AND pr.side = b.side AND pr.pos = b.r
