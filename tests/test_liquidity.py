"""Order cost, book turnover, later prices and polling gaps, worked by hand on small books."""

import pytest

from depthkit.plans import quality
from tests.test_snapshot import TICKER, body, one_cycle, responses_df


def book(asks, bids=((1, 1, 1),)):
    return {"asks": [list(map(str, x)) for x in asks], "bids": [list(map(str, x)) for x in bids]}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    def cycle(last, *asks, **kw):
        return one_cycle(book(asks, **kw), ticker=dict(TICKER, last=last))
    cycles = [("A", 0, cycle("10", (10, 5, 1), (11, 0, 1), (12, 10, 1), bids=((9, 15, 1),))),
              ("A", 1, cycle("11", ("12.0", 1, 1), (10, 1, 1), (13, 1, 1), (13, 2, 1))),
              ("A", 2, one_cycle(book([(1, 1, "x")]), ticker=dict(TICKER, last="20"))),
              ("A", 4, [("ticker", body([TICKER]), 200)]),
              ("A", 5, cycle("0", (13, 0, 1), bids=((0, 3, 1),))), ("a", 1, cycle("7", (5, 1, 1))),
              ("A", 1445, cycle("5", (13, 1, 1)))]
    folder = str(tmp_path_factory.mktemp("landed"))
    responses_df(spark, cycles).write.parquet(f"{folder}/responses.parquet")
    return folder


def minute(ts):
    return ts.day * 1440 - 2880 + ts.hour * 60 + ts.minute


def test_gaps_tell_failed_cycles_from_stopped_polling(spark, landed):
    out = [(r.inst_id, minute(r.last_before), minute(r.first_after), r.missed, r.attempted)
           for r in quality.polling_gaps(spark, landed).collect()]
    assert sorted(out) == [("A", 2, 5, 2, 1), ("A", 5, 1445, 1439, 0)]
