-- Typed fields of each cycle's winning one-minute candle (elements 0-8 of data[0]).
-- include: accepted
-- include: winners
WITH recs AS (
  SELECT inst_id, cycle_ts, json_extract(body, '$.data[0]') AS rec
  FROM winners WHERE feed = 'candlestick' AND json_type(body, '$.data[0]') = 'ARRAY'
)
SELECT inst_id, cycle_ts,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[0]'), '-?(0|[1-9][0-9]*)') THEN TRY_CAST(json_extract_string(rec, '$[0]') AS BIGINT) END AS candle_ts,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[1]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[1]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[1]') AS DOUBLE) END AS "open",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[2]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[2]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[2]') AS DOUBLE) END AS "high",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[3]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[3]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[3]') AS DOUBLE) END AS "low",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[4]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[4]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[4]') AS DOUBLE) END AS "close",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[5]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[5]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[5]') AS DOUBLE) END AS "volume",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[6]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[6]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[6]') AS DOUBLE) END AS "volCcy",
       CASE WHEN regexp_full_match(json_extract_string(rec, '$[7]'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(json_extract_string(rec, '$[7]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(rec, '$[7]') AS DOUBLE) END AS "volCcyQuote",
       json_extract_string(rec, '$[8]') AS confirm
FROM recs
