-- Levels per occurring order count, per side of each valid deep book.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side, cnt, count(*) AS n_levels FROM valid_levels GROUP BY ALL
