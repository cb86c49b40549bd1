-- Typed fields of each cycle's winning ticker; values that are missing or not JSON
-- numbers (finite doubles, integer literals for ts) are null.
-- include: accepted
-- include: winners
WITH recs AS (
  SELECT inst_id, cycle_ts, json_extract(body, '$.data[0]') AS rec
  FROM winners WHERE feed = 'ticker' AND json_type(body, '$.data[0]') = 'OBJECT'
)
SELECT inst_id, cycle_ts,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.ts'), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(json_extract_string(rec, '$.ts') AS BIGINT) END AS ts,
       json_extract_string(rec, '$.instType') AS "instType",
       json_extract_string(rec, '$.instId') AS "instId",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.last'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.last') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.last') AS DOUBLE) END AS "last",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.lastSz'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.lastSz') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.lastSz') AS DOUBLE) END AS "lastSz",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.askPx'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.askPx') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.askPx') AS DOUBLE) END AS "askPx",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.askSz'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.askSz') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.askSz') AS DOUBLE) END AS "askSz",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.bidPx'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.bidPx') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.bidPx') AS DOUBLE) END AS "bidPx",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.bidSz'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.bidSz') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.bidSz') AS DOUBLE) END AS "bidSz",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.open24h'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.open24h') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.open24h') AS DOUBLE) END AS "open24h",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.high24h'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.high24h') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.high24h') AS DOUBLE) END AS "high24h",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.low24h'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.low24h') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.low24h') AS DOUBLE) END AS "low24h",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.volCcy24h'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.volCcy24h') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.volCcy24h') AS DOUBLE) END AS "volCcy24h",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.vol24h'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.vol24h') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.vol24h') AS DOUBLE) END AS "vol24h",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.sodUtc0'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.sodUtc0') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.sodUtc0') AS DOUBLE) END AS "sodUtc0",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.sodUtc8'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$.sodUtc8') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$.sodUtc8') AS DOUBLE) END AS "sodUtc8"
FROM recs
