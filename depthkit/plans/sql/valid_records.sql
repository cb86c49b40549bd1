-- Per feed of each complete cycle, whether its winning payload converts into its
-- output record, all or nothing.
-- include: accepted
-- include: winners
-- include: snapshot_checks
-- include: valid_levels
SELECT c.inst_id, c.cycle_ts, f.feed,
       coalesce(CASE f.feed WHEN 'order_book' THEN o.ok WHEN 'candlestick' THEN k.ok
                            WHEN 'ticker' THEN t.ok ELSE v.inst_id IS NOT NULL END, false) AS valid
FROM complete c
CROSS JOIN (VALUES ('order_book'), ('candlestick'), ('ticker'), ('books_full')) f(feed)
LEFT JOIN top_ok o ON o.inst_id = c.inst_id AND o.cycle_ts = c.cycle_ts
LEFT JOIN candle_ok k ON k.inst_id = c.inst_id AND k.cycle_ts = c.cycle_ts
LEFT JOIN ticker_ok t ON t.inst_id = c.inst_id AND t.cycle_ts = c.cycle_ts
LEFT JOIN valid_books v ON v.inst_id = c.inst_id AND v.cycle_ts = c.cycle_ts
