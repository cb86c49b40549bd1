-- Per instrument and UTC minute of the ticker ts: best ask and bid of the
-- minute's last snapshot (latest ts, then latest cycle), spread, mid price, and
-- the mean and widest spread of the minute.
-- include: accepted
-- include: winners
-- include: snapshot_checks
WITH snaps AS (
  SELECT s.inst_id, s.cycle_ts, t.ts, t."askPx" AS ask, t."bidPx" AS bid,
         t."askPx" - t."bidPx" AS spread,
         date_trunc('minute', make_timestamp(t.ts * 1000)) AS minute
  FROM snapshot_keys s
  JOIN ticker_ok t USING (inst_id, cycle_ts)
  JOIN candle_ok k USING (inst_id, cycle_ts)
)
SELECT inst_id, minute, count(*) AS n_snapshots,
       arg_max(ask, (ts, cycle_ts)) AS ask, arg_max(bid, (ts, cycle_ts)) AS bid,
       arg_max(spread, (ts, cycle_ts)) AS spread,
       (arg_max(ask, (ts, cycle_ts)) + arg_max(bid, (ts, cycle_ts))) / 2 AS mid,
       avg(spread) AS avg_spread, max(spread) AS max_spread
FROM snaps GROUP BY inst_id, minute
