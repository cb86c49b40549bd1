-- Volume-weighted mean price per side of each valid deep book.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS wavg_vol
FROM valid_levels GROUP BY ALL
