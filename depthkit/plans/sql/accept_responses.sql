-- Accepted responses, one row per fetch.
-- include: accepted
SELECT fetch_id, inst_id, cycle_ts, feed, fetched_at FROM accepted
