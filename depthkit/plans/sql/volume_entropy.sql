-- Shannon entropy in bits of the volume shares of all levels of both sides of each
-- valid deep book; 0.0 when the book holds no volume.
-- include: accepted
-- include: valid_levels
WITH totals AS (
  SELECT inst_id, cycle_ts, sum(volume) AS total FROM valid_levels GROUP BY ALL
)
SELECT t.inst_id, t.cycle_ts,
       CASE WHEN t.total > 0
            THEN -sum(CASE WHEN l.volume > 0 THEN (l.volume / t.total) * log2(l.volume / t.total)
                           ELSE 0.0 END)
            ELSE 0.0 END AS entropy
FROM totals t JOIN valid_levels l USING (inst_id, cycle_ts)
GROUP BY t.inst_id, t.cycle_ts, t.total
