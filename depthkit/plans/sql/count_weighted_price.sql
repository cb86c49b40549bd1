-- Order-count-weighted mean price per side of each valid deep book; 0.0 when the
-- side holds no orders.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side,
       CASE WHEN sum(cnt) > 0 THEN sum(price * cnt) / sum(cnt) ELSE 0.0 END AS wavg_cnt
FROM valid_levels GROUP BY ALL
