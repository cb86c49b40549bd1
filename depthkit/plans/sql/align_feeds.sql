-- Cycles with a winning response for all four feeds, with the winners' fetch ids.
-- include: accepted
WITH w AS (
  SELECT inst_id, cycle_ts, feed, arg_max(fetch_id, (fetched_at, fetch_id)) AS id
  FROM accepted GROUP BY inst_id, cycle_ts, feed
)
SELECT inst_id, cycle_ts,
       max(id) FILTER (WHERE feed = 'order_book') AS order_book_id,
       max(id) FILTER (WHERE feed = 'candlestick') AS candlestick_id,
       max(id) FILTER (WHERE feed = 'ticker') AS ticker_id,
       max(id) FILTER (WHERE feed = 'books_full') AS books_full_id
FROM w GROUP BY inst_id, cycle_ts
HAVING count(DISTINCT feed) FILTER (WHERE feed IN ('order_book', 'candlestick', 'ticker', 'books_full')) = 4
