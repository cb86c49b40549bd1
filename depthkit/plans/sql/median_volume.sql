-- Exact median level volume per side of each valid deep book (mean of the middle
-- two for an even number of levels).
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side, CAST(median(volume) AS DOUBLE) AS med_vol FROM valid_levels GROUP BY ALL
