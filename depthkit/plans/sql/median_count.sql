-- Exact median orders per level per side of each valid deep book.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side, CAST(median(cnt) AS DOUBLE) AS med_cnt FROM valid_levels GROUP BY ALL
