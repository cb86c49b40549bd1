"""Watches poll cycles on the stream: each is decided as soon as it is complete, or when its time is over."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from depthkit import FEEDS
from depthkit.operators.responses import is_accepted

NOT_YET = -1


def watch_cycles(stream: DataFrame, minutes: int = 10) -> DataFrame:
    """For each cycle whether it is `complete`, when that was decided, and which feeds are `missing`.

    Only responses that land within `minutes` of the cycle's start count, and they have to arrive in
    the order in which they landed. A complete cycle is reported in the batch of its last feed, as of
    the landing of that feed's first accepted response. An incomplete one is reported when its time is
    over, which later responses of any cycle show. Then its state, four times and a flag, is dropped.
    """
    patience = minutes * 60_000_000

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        inst_id, cycle = key[0], int(key[1])
        *first, done = state.get if state.exists else (*(NOT_YET for _ in FEEDS), False)

        def report(decided: int) -> pd.DataFrame:
            missing = sorted(feed for feed, landed in zip(FEEDS, first) if landed == NOT_YET)
            return pd.DataFrame({"inst_id": [inst_id], "cycle": [cycle], "decided": [decided], "missing": [missing]})

        if state.hasTimedOut:
            state.remove()
            if not done:
                yield report(cycle + patience)
            return
        for batch in batches:
            for feed, landed in batch.groupby("accepted_feed")["landed"].min().items():
                i = FEEDS.index(feed)
                first[i] = landed if first[i] == NOT_YET else min(first[i], landed)
        if not done and NOT_YET not in first:
            done = True
            yield report(max(first))
        state.update((*map(int, first), done))
        state.setTimeoutTimestamp((cycle + patience) // 1000 + 1)

    timely = F.col("landed_at") <= F.col("cycle_ts") + F.expr(f"INTERVAL {minutes} MINUTES")
    rows = stream.withWatermark("landed_at", "0 seconds").where(timely).select(
        "inst_id", F.unix_micros("cycle_ts").alias("cycle"), "landed_at", F.unix_micros("landed_at").alias("landed"),
        F.when(is_accepted() & F.col("feed").isin(*FEEDS), F.col("feed")).alias("accepted_feed"))
    decided = rows.groupBy("inst_id", "cycle").applyInPandasWithState(
        decide, "inst_id string, cycle long, decided long, missing array<string>",
        ", ".join(f"{feed} long" for feed in FEEDS) + ", done boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return decided.select("inst_id", F.timestamp_micros("cycle").alias("cycle_ts"), (F.size("missing") == 0).alias("complete"),
                          F.timestamp_micros("decided").alias("decided_at"), "missing")
