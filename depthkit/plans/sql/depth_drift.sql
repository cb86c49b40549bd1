-- Per instrument, each depth summary next to the instrument's previous one (by
-- cycle_ts) and the change of each side's volume-weighted price and total volume.
-- include: accepted
-- include: winners
-- include: snapshot_checks
-- include: valid_levels
-- include: volume_bands
-- include: depth_summary
WITH paired AS (
  SELECT inst_id, cycle_ts, wavg_vol_ask, wavg_vol_bid, tot_vol_ask, tot_vol_bid,
         lag(cycle_ts) OVER w AS prev_cycle_ts,
         lag(wavg_vol_ask) OVER w AS p_wa, lag(wavg_vol_bid) OVER w AS p_wb,
         lag(tot_vol_ask) OVER w AS p_ta, lag(tot_vol_bid) OVER w AS p_tb
  FROM depth_summary
  WINDOW w AS (PARTITION BY inst_id ORDER BY cycle_ts)
)
SELECT inst_id, cycle_ts, prev_cycle_ts, wavg_vol_ask, wavg_vol_bid, tot_vol_ask, tot_vol_bid,
       wavg_vol_ask - p_wa AS d_wavg_vol_ask, wavg_vol_bid - p_wb AS d_wavg_vol_bid,
       tot_vol_ask - p_ta AS d_tot_vol_ask, tot_vol_bid - p_tb AS d_tot_vol_bid
FROM paired
