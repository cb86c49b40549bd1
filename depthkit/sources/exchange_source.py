"""The exchange as a Spark data source, for one-off reads and for streams.

`register` ties a transport and a schedule of poll cycles to a format name. Then

    spark.read.format("exchange").option("landing", folder).load().where("feed = 'ticker'")

asks only for tickers, and `spark.readStream` with the same options polls each cycle as it comes due.
Rows have the layout of the `responses` table. Call `load()` again for each other filter: Spark keeps the
filters that it pushed into a loaded source, and later uses of the same DataFrame would lack rows.
A stream with the trigger `availableNow` runs one batch at each start; after a crash that is the broken one.

Options:
- `landing` (required): folder on storage that all executors share. Every answer is written there before
  Spark gets it, and a request whose answer lies there is never sent again. So a restarted stream, a
  repeated batch or a DataFrame that is used twice costs no requests. `landed_responses` reads it.
- `instruments`, `feeds`: JSON lists of those wanted; by default all. Filters of a one-off read on `inst_id`
  and `feed` narrow them further. Spark pushes no filters into streams of Python sources.
- `until`: the latest cycle to poll, in microseconds since 1970; by default now.
- `group`: how many instruments of a cycle, or of several cycles of a day, one task asks for; 25 by default.
  A task that dies before it has landed its group asks for that group again.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, In,
                                    InputPartition)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depthkit.schemas import RESPONSES
from depthkit.sources import exchange

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The poll cycles after one instant and up to another, with the instruments due in each.
Schedule = Callable[[int, int], Iterable[tuple[int, list[str]]]]
IN_FLIGHT = 4
DAY = 86_400_000_000  # in microseconds; answers of a day share a folder


def every_minute(instruments: list[str], period_s: int = 60) -> Schedule:
    """All instruments once a minute. Of several minutes that have passed only the last is polled, since
    an exchange can't tell what its books held before."""
    def due(after: int, until: int) -> list[tuple[int, list[str]]]:
        latest = until - until % (period_s * 1_000_000)
        return [(latest, instruments)] if latest > after else []
    return due


@dataclass
class Poll(InputPartition):
    """The requests of one task: some feeds of some instruments, by cycle. The cycles ascend, all on one day."""

    cycles: list[tuple[int, list[str]]]
    feeds: list[str]


class Polling:
    """What one-off and continuous reads share: planning the requests, and landing their answers."""

    def __init__(self, transport: exchange.Transport, schedule: Schedule, options: dict) -> None:
        self.transport, self.schedule = transport, schedule
        self.landing = options["landing"]
        self.group = int(options.get("group", 25))
        self.until = int(options["until"]) if "until" in options else None
        self.instruments = set(json.loads(options["instruments"])) if "instruments" in options else None
        self.feeds = json.loads(options["feeds"]) if "feeds" in options else [feed for feed, _, _ in exchange.FEED_REQUESTS]
        self.arrow_schema = to_arrow_schema(RESPONSES)

    def now(self) -> int:
        return time.time_ns() // 1000 if self.until is None else self.until

    def plan(self, after: int, until: int) -> list[Poll]:
        polls, left = [], 0
        for cycle, due in self.schedule(after, until) if self.feeds else ():
            wanted = sorted(set(due) if self.instruments is None else self.instruments.intersection(due))
            while wanted:
                if not left or polls[-1].cycles[0][0] // DAY != cycle // DAY:
                    polls.append(Poll([], self.feeds))
                    left = self.group
                polls[-1].cycles.append((cycle, wanted[:left]))
                wanted, left = wanted[left:], left - len(wanted[:left])
        return polls

    def read(self, poll: Poll | None) -> Iterator[pa.RecordBatch]:
        if poll is None:  # Spark asks for one partition even where none is planned
            return
        first, last = poll.cycles[0][0], poll.cycles[-1][0]
        files, root = fs.FileSystem.from_uri(self.landing)
        folder = f"{root.rstrip('/')}/{first // DAY}"
        missing = {(cycle, inst, feed): None for cycle, due in poll.cycles for inst in due for feed in poll.feeds}
        for entry in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            if not entry.base_name.endswith(".parquet") or entry.base_name.startswith("_"):
                continue
            start, end = map(int, entry.base_name.split("-")[:2])
            if end < first or start > last:
                continue
            for batch in pq.read_table(entry.path, filesystem=files, schema=self.arrow_schema).to_batches():
                keys = list(zip(batch["cycle_ts"].cast(pa.int64()).to_pylist(), batch["inst_id"].to_pylist(), batch["feed"].to_pylist()))
                yield batch.filter(pa.array([key in missing for key in keys], pa.bool_()))
                for key in keys:
                    missing.pop(key, None)
        if missing:
            feeds = {feed: {"feed": feed, "path": path, "params": params} for feed, path, params in exchange.FEED_REQUESTS}
            epoch = dt.datetime.fromtimestamp(0, dt.timezone.utc)
            requests = [{"inst_id": inst, "cycle_ts": epoch + dt.timedelta(microseconds=cycle), **feeds[feed]}
                        for cycle, inst, feed in missing]
            with ThreadPoolExecutor(IN_FLIGHT) as pool:
                answers = list(pool.map(lambda request: exchange.answer(self.transport, request), requests))
            rows = pa.Table.from_pylist(answers, self.arrow_schema)
            self._land(files, folder, f"{first}-{last}-{uuid.uuid4()}.parquet", rows)
            yield from rows.to_batches()

    @staticmethod
    def _land(files: fs.FileSystem, folder: str, name: str, rows: pa.Table) -> None:
        """Writes a whole file under a name that readers skip, then renames it."""
        files.create_dir(folder, recursive=True)
        pq.write_table(rows, f"{folder}/_{name}", filesystem=files)
        files.move(f"{folder}/_{name}", f"{folder}/{name}")


class OneOffReader(Polling, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrows the requests by equality and membership; Spark applies all other filters itself."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute in (("inst_id",), ("feed",)):
                values = set(condition.value if isinstance(condition, In) else [condition.value])
                if condition.attribute == ("feed",):
                    self.feeds = [feed for feed in self.feeds if feed in values]
                else:
                    self.instruments = values if self.instruments is None else self.instruments & values
            else:
                yield condition

    def partitions(self) -> list[Poll]:
        return self.plan(0, self.now())


class StreamReader(Polling, DataSourceStreamReader):
    """Offsets are poll cycles, so a checkpoint says which cycles have been read."""

    def initialOffset(self) -> dict:
        return {"cycle": 0}

    def latestOffset(self) -> dict:
        return {"cycle": self.now()}

    def partitions(self, start: dict, end: dict) -> list[Poll]:
        return self.plan(start["cycle"], end["cycle"])


class ExchangeSource(DataSource):
    transport: exchange.Transport
    schedule: Schedule

    def schema(self) -> StructType:
        return RESPONSES

    def reader(self, schema: StructType) -> OneOffReader:
        return OneOffReader(self.transport, self.schedule, self.options)

    def streamReader(self, schema: StructType) -> StreamReader:
        return StreamReader(self.transport, self.schedule, self.options)


def register(spark: SparkSession, transport: exchange.Transport, schedule: Schedule, name: str = "exchange") -> None:
    """Makes an exchange readable under a format name, and lets Spark push filters into Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(type("Exchange", (ExchangeSource,), {
        "name": classmethod(lambda cls: name), "transport": staticmethod(transport), "schedule": staticmethod(schedule)}))


def landed_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Every answer that reads of the source have landed in a folder."""
    return spark.read.schema(RESPONSES).option("recursiveFileLookup", "true").parquet(landing)
