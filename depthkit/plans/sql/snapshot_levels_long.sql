-- The stored top-book levels of every market snapshot, one row per side and level.
-- include: accepted
-- include: winners
-- include: snapshot_checks
SELECT s.inst_id, s.cycle_ts, t.ts, l.side, CAST(l.pos AS BIGINT) AS pos, l.price, l.quantity, l.num_orders
FROM snapshot_keys s
JOIN ticker_ok t ON t.inst_id = s.inst_id AND t.cycle_ts = s.cycle_ts
JOIN top_typed l ON l.inst_id = s.inst_id AND l.cycle_ts = s.cycle_ts
