-- JSON type of the first element of each accepted payload's data array.
-- include: accepted
SELECT fetch_id, feed,
       CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0
            THEN CASE json_type(body, '$.data[0]')
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                   WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'NULL' THEN 'null' ELSE 'number' END
       END AS head_type
FROM accepted
