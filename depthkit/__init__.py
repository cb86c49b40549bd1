"""depthkit: exchange market-data analytics on Apache Spark.

The library turns landed exchange responses (top book, candle, ticker and deep
order book, fetched once per poll cycle) into validated market snapshots and
deep-book depth summaries, in batch and under Structured Streaming.

Layout:
  functions/  column expressions (JSON numbers, envelopes, UTC text clocks)
  sources/    table readers with explicit schemas, spool files, exchange source
  operators/  DataFrame -> DataFrame steps (alignment, snapshots, statistics)
  plans/      jobs of (spark, data_dir) that compose operators into results
  streaming/  incremental versions of the ingestion jobs
"""

FEEDS = ("order_book", "candlestick", "ticker", "books_full")
CYCLE_KEY = ("inst_id", "cycle_ts")
