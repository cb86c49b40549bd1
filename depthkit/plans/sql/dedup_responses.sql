-- One current response per (cycle, feed): the winner, else the latest attempt.
WITH r AS (SELECT DISTINCT * FROM responses),
a AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_extract_string(body, '$.code') = '0', false) AS acc
  FROM r
)
SELECT inst_id, cycle_ts, feed,
       coalesce(arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE acc),
                arg_max(fetch_id, (fetched_at, fetch_id))) AS fetch_id,
       bool_or(acc) AS accepted,
       count(DISTINCT fetch_id) AS n_attempts
FROM a GROUP BY inst_id, cycle_ts, feed
