-- All levels of both sides of each valid deep book.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side, pos, volume FROM valid_levels
