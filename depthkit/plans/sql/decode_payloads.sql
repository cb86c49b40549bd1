-- Envelope fields of each distinct fetch: whether the body is a JSON object, its code
-- and msg as text, and the number of data elements when data is an array.
WITH fetches AS (
  SELECT DISTINCT fetch_id, feed, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS parsed
  FROM responses
)
SELECT fetch_id, feed, parsed,
       CASE WHEN parsed THEN json_extract_string(body, '$.code') END AS code,
       CASE WHEN parsed THEN json_extract_string(body, '$.msg') END AS msg,
       CASE WHEN parsed AND json_type(body, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.data') AS BIGINT) END AS n_data
FROM fetches
