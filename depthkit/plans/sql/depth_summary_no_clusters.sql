-- The exact depth summary of every snapshot cycle whose deep book is valid: the
-- snapshot's ts, date and time, and per side the exact medians, weighted prices and
-- total volume, the entropy of both sides pooled, and the 75% volume and count bands.
-- include: accepted
-- include: winners
-- include: snapshot_checks
-- include: valid_levels
-- include: volume_bands
-- include: depth_summary
SELECT * FROM depth_summary
