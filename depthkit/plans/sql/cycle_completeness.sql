-- Daily collection quality per instrument: cycles with any response, complete
-- cycles, cycles that gave a snapshot, and snapshot cycles whose deep book is valid.
-- include: accepted
-- include: winners
-- include: snapshot_checks
-- include: valid_levels
WITH seen AS (SELECT DISTINCT inst_id, cycle_ts FROM responses)
SELECT s.inst_id, strftime(s.cycle_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       count(*) AS cycles,
       count(c.inst_id) AS complete,
       count(k.inst_id) AS snapshots,
       count(CASE WHEN k.inst_id IS NOT NULL AND v.inst_id IS NOT NULL THEN 1 END) AS depth
FROM seen s
LEFT JOIN complete c ON c.inst_id = s.inst_id AND c.cycle_ts = s.cycle_ts
LEFT JOIN snapshot_keys k ON k.inst_id = s.inst_id AND k.cycle_ts = s.cycle_ts
LEFT JOIN valid_books v ON v.inst_id = s.inst_id AND v.cycle_ts = s.cycle_ts
GROUP BY ALL
