-- Total volume per side of each valid deep book.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side, sum(volume) AS tot_vol FROM valid_levels GROUP BY ALL
