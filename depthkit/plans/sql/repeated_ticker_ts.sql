-- Ticker timestamps held by two or more snapshot cycles of one instrument.
-- include: accepted
-- include: winners
-- include: snapshot_checks
SELECT s.inst_id, t.ts, count(*) AS n_cycles, min(s.cycle_ts) AS first_cycle,
       max(s.cycle_ts) AS last_cycle
FROM snapshot_keys s JOIN ticker_ok t USING (inst_id, cycle_ts)
GROUP BY s.inst_id, t.ts HAVING count(*) >= 2
