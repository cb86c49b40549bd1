-- Prices of the shortest 75% volume band per side: asks (price[l], price[r]), bids
-- (price[r], price[l]); a side without volume reports its best price twice.
-- include: accepted
-- include: valid_levels
-- include: volume_bands
SELECT b.inst_id, b.cycle_ts, b.side,
       CASE WHEN b.side = 'ask' THEN pl.price ELSE pr.price END AS "min",
       CASE WHEN b.side = 'ask' THEN pr.price ELSE pl.price END AS "max"
FROM bands b
JOIN weights pl ON pl.inst_id = b.inst_id AND pl.cycle_ts = b.cycle_ts AND pl.side = b.side AND pl.pos = b.l
JOIN weights pr ON pr.inst_id = b.inst_id AND pr.cycle_ts = b.cycle_ts AND pr.side = b.side AND pr.pos = b.r
