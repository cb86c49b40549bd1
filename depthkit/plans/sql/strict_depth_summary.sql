-- The depth summary restricted to books whose every level has exactly three elements.
-- include: accepted
-- include: winners
-- include: snapshot_checks
-- include: valid_levels
-- include: volume_bands
-- include: depth_summary
WITH three_wide AS (
  SELECT inst_id, cycle_ts FROM typed_levels GROUP BY ALL HAVING bool_and(width = 3)
)
SELECT d.* FROM depth_summary d JOIN three_wide USING (inst_id, cycle_ts)
