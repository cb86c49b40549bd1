-- Every level of every winning deep book in long form, typed, with a validity flag.
-- include: accepted
-- include: valid_levels
SELECT inst_id, cycle_ts, side, pos,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       cnt,
       coalesce(isfinite(price) AND price >= 0 AND isfinite(volume) AND volume >= 0 AND cnt >= 0,
                false) AS valid
FROM typed_levels
