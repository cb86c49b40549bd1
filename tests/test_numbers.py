"""Only JSON number syntax converts."""

from pyspark.sql import functions as F

from depthkit.functions.numbers import json_double, json_long
from depthkit.sources.spool import spool_records


def test_nothing_may_stand_around_a_number(spark):
    texts = ["7.5", "7", "-0", "1e3", "7.5\n", "7\n", " 7", "7 ", "+7", "07", "7.", "nan", "1d", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    out = {r.text: (r.d, r.n) for r in rows.select("text", json_double("text").alias("d"), json_long("text").alias("n")).collect()}
    assert {t: v for t, v in out.items() if v != (None, None)} == {
        "7.5": (7.5, None), "7": (7.0, 7), "-0": (-0.0, 0), "1e3": (1000.0, None)}


def test_spooled_times_follow_the_same_syntax(spark):
    files = spark.createDataFrame([("a", "realtime", '[{"ts": "5\\n"}, {"ts": 5}]')], "path string, prefix string, text string")
    assert [r.ts for r in spool_records(files).orderBy(F.col("pos")).collect()] == [None, 5]
