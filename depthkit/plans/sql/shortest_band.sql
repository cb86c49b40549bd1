-- Shortest run of consecutive levels per side holding at least 75% of the side's
-- volume (exact decimal weights from the wire text). For each right edge, an as-of
-- join finds the largest left edge whose preceding volume leaves enough; the
-- narrowest range wins, then the smaller left edge; [0, 0] when the side has no volume.
-- include: accepted
-- include: valid_levels
-- include: volume_bands
SELECT inst_id, cycle_ts, side, l, r FROM bands
