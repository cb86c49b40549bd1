-- One market snapshot per complete cycle whose top book, candle and ticker all
-- convert: ticker time with its UTC date and time, the first 25 levels per side,
-- the candle and the ticker fields.
-- include: accepted
-- include: winners
-- include: snapshot_checks
WITH sides AS (
  SELECT inst_id, cycle_ts, side,
         list({'price': price, 'quantity': quantity, 'num_orders': num_orders} ORDER BY pos) AS levels
  FROM top_typed GROUP BY ALL
)
SELECT s.inst_id, s.cycle_ts, t.ts,
       strftime(epoch_ms(t.ts), '%Y-%m-%d') AS date, strftime(epoch_ms(t.ts), '%H:%M:%S') AS time,
       coalesce(b.levels, []) AS bids, coalesce(a.levels, []) AS asks,
       k."open", k."high", k."low", k."close", k."volume", k."volCcy", k."volCcyQuote", k.confirm,
       t."instType", t."instId", t."last", t."lastSz", t."askPx", t."askSz", t."bidPx", t."bidSz", t."open24h", t."high24h", t."low24h", t."volCcy24h", t."vol24h", t."sodUtc0", t."sodUtc8"
FROM snapshot_keys s
JOIN ticker_ok t USING (inst_id, cycle_ts)
JOIN candle_ok k USING (inst_id, cycle_ts)
LEFT JOIN sides b ON b.inst_id = s.inst_id AND b.cycle_ts = s.cycle_ts AND b.side = 'bid'
LEFT JOIN sides a ON a.inst_id = s.inst_id AND a.cycle_ts = s.cycle_ts AND a.side = 'ask'
