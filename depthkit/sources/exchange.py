"""Polling the exchange for the four feeds of many instruments.

`poll_cycle` deals the requests of one poll cycle (one per instrument and feed)
out over the executors, where each task has several in flight, so a cycle over
thousands of instruments is not limited by one machine. `land_cycle` writes the
answers, in the layout of the `responses` table, to the landing folder that the
batch and streaming jobs read. A polled DataFrame fetches again whenever it is
used again, so work from the landed rows. A fetch is not retried; a transport failure becomes a row with a
null status and the error text, so no attempt is lost.

The transport is injected: `http_transport(base_url)` for a live exchange, or
any picklable callable taking a request dict and returning
(status, body, error), which tests use to replay recorded bodies.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthkit.schemas import RESPONSES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The four market-data requests of one poll cycle: feed name, REST path and
# query parameters (top book 25 levels per side, one 1-minute candle, the
# ticker, deep book 5,000 levels per side).
FEED_REQUESTS = (
    ("order_book", "/api/v5/market/books", {"sz": "25"}),
    ("candlestick", "/api/v5/market/candles", {"bar": "1m", "limit": "1"}),
    ("ticker", "/api/v5/market/ticker", {}),
    ("books_full", "/api/v5/market/books-full", {"sz": "5000"}),
)

Transport = Callable[[dict], tuple]


def http_transport(base_url: str, timeout: float = 10.0) -> Transport:
    """A transport doing HTTP GET requests against `base_url`."""
    def fetch(request: dict) -> tuple:
        import urllib.error
        import urllib.parse
        import urllib.request
        query = urllib.parse.urlencode({"instId": request["inst_id"], **request["params"]})
        url = f"{base_url.rstrip('/')}{request['path']}?{query}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"
    return fetch


def _fetch_id(when: dt.datetime, inst_id: str, feed: str) -> int:
    """Time-ordered 64-bit id: milliseconds in the high bits, a request hash below."""
    ms = int(when.timestamp() * 1000)
    return (ms << 20) | (zlib.crc32(f"{inst_id}/{feed}".encode()) & 0xFFFFF)


def answer(transport: Transport, request: dict) -> dict:
    """Sends one request and returns its answer as a row of the `responses` table."""
    status, body, error = transport(request)
    done = dt.datetime.now(dt.timezone.utc)
    return {"fetch_id": _fetch_id(done, request["inst_id"], request["feed"]), "inst_id": request["inst_id"],
            "cycle_ts": request["cycle_ts"], "feed": request["feed"], "fetched_at": done, "http_status": status,
            "body": body, "error": error, "landed_at": done}


def poll_cycle(requests: DataFrame, transport: Transport, cycle_ts: dt.datetime,
               feeds=FEED_REQUESTS, tasks: int | None = None, in_flight: int = 4) -> DataFrame:
    """Fetch every feed of every instrument in `requests` (column inst_id, plus any
    columns the transport reads) for the cycle starting at `cycle_ts`.

    `tasks` share the requests (by default twice the cluster's cores), each with
    `in_flight` at a time."""
    cycle_ts = cycle_ts.astimezone(dt.timezone.utc)
    extra = [c for c in requests.columns if c != "inst_id"]
    feed_rows = F.array(*[F.struct(F.lit(name).alias("feed"), F.lit(path).alias("path"))
                          for name, path, _ in feeds])
    params = {name: p for name, _, p in feeds}
    tasks = tasks or 2 * requests.sparkSession.sparkContext.defaultParallelism
    work = requests.select("inst_id", *extra, F.inline(feed_rows)).repartition(tasks, "inst_id", "feed")

    def fetch(rec: dict) -> dict:
        return answer(transport, dict(rec, params=params[rec["feed"]], cycle_ts=cycle_ts))

    def fetch_all(batches):
        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                frame = pd.DataFrame(pool.map(fetch, pdf.to_dict("records")), columns=RESPONSES.fieldNames())
                frame["http_status"] = frame["http_status"].astype("Int32")
                yield frame

    return work.mapInPandas(fetch_all, RESPONSES)


def land_cycle(requests: DataFrame, transport: Transport, cycle_ts: dt.datetime, landing_dir: str,
               **options) -> DataFrame:
    """Poll one cycle, append its responses to the landing folder, and return them as landed."""
    poll_cycle(requests, transport, cycle_ts, **options).write.mode("append").parquet(landing_dir)
    return (requests.sparkSession.read.schema(RESPONSES).parquet(landing_dir)
            .where(F.col("cycle_ts") == F.lit(cycle_ts.astimezone(dt.timezone.utc))))


def next_cycle_start(now: float | None = None, period_s: int = 60) -> dt.datetime:
    """Start of the next poll period (cycles start on period boundaries)."""
    now = time.time() if now is None else now
    return dt.datetime.fromtimestamp((int(now) // period_s + 1) * period_s, dt.timezone.utc)
