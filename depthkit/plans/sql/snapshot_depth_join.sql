-- Ticker prices of each snapshot next to the exact depth statistics of its cycle.
-- include: accepted
-- include: winners
-- include: snapshot_checks
-- include: valid_levels
-- include: volume_bands
-- include: depth_summary
SELECT d.inst_id, d.cycle_ts, d.ts, t."last", t."bidPx", t."askPx",
       d.wavg_vol_ask, d.wavg_vol_bid, d.tot_vol_ask, d.tot_vol_bid, d.entropy
FROM depth_summary d JOIN ticker_ok t USING (inst_id, cycle_ts)
