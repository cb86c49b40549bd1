"""Deciding cycles on a stream of responses that the test makes up."""

import datetime as dt

from pyspark.sql import functions as F

from depthkit import FEEDS, schemas
from depthkit.streaming.ingest import response_stream
from depthkit.streaming.watch import watch_cycles

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_cycles_are_decided_as_early_as_possible(spark, tmp_path):
    def answer(inst, minute, feed, landed, status=200):
        return (minute * 1000 + landed, inst, T0 + dt.timedelta(minutes=minute), feed, T0, status, '{"code": 0}', None,
                T0 + dt.timedelta(seconds=landed))

    parts = [[answer("A", 0, feed, 10 + i) for i, feed in enumerate(FEEDS[:3])] + [answer("B", 0, "ticker", 20, 500)],
             [answer("A", 0, FEEDS[3], 70), answer("A", 0, "ticker", 71), answer("B", 0, "ticker", 72)],
             [answer("B", 0, "candlestick", 601), answer("C", 10, "ticker", 700)], [answer("C", 20, "ticker", 1300)]]
    seen = []
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        (watch_cycles(response_stream(spark, f"{tmp_path}/landing")).writeStream.format("parquet")
         .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        out = spark.read.parquet(f"{tmp_path}/out").withColumn("at", F.unix_seconds("decided_at") - int(T0.timestamp()))
        seen.append(sorted((r.inst_id, r.cycle_ts.minute, r.complete, r["at"], tuple(r.missing)) for r in out.collect()))
    a = ("A", 0, True, 70, ())
    b = ("B", 0, False, 600, ("books_full", "candlestick", "order_book"))
    c = ("C", 10, False, 1200, ("books_full", "candlestick", "order_book"))
    assert seen == [[], [a], [a, b], [a, b, c]]
