"""Catalog tables: provisioning, guarded appends, merges, partition rebuilds, spooling."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from depthkit.plans import warehouse
from depthkit.session import ensure_checkpoint_dir
from depthkit.sources.spool import read_spool_dir, spool_records

SCHEMA = StructType([StructField("inst_id", StringType()), StructField("cycle_ts", TimestampType()),
                     StructField("ts", LongType(), False, {"comment": "epoch milliseconds"}),
                     StructField("date", StringType()), StructField("v", DoubleType())])
T0 = dt.datetime(2026, 3, 5, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)


# Input rows may break the table's rules (a null ts), so their schema is all nullable.
INPUT = StructType([StructField(f.name, f.dataType, True) for f in SCHEMA.fields])


def _rows(spark, items):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=m), ts, d, v) for i, m, ts, d, v in items], INPUT)


@pytest.fixture()
def db(spark):
    ensure_checkpoint_dir(spark)
    name, location = warehouse.scratch_database(spark, "wh_test")
    warehouse.provision_tables(spark, name, location, {"snap": SCHEMA})
    return name


def _keys(df):
    return sorted((r.inst_id, r.cycle_ts.minute, r.ts) for r in df.collect())


def test_provisioning_never_replaces_a_table(spark, db):
    table = f"{db}.snap"
    warehouse.append_rows(spark, _rows(spark, [("A", 0, 1, "2026-03-05", 1.0)]), table,
                          required=("ts",))
    assert warehouse.provision_tables(spark, db, tables={"snap": SCHEMA}) == []
    assert spark.table(table).count() == 1
    cols = {r.column_name: r.nullable for r in
            warehouse.describe_tables(spark, db, {"snap": SCHEMA}).collect()}
    assert cols["ts"] is False and cols["v"] is True


def test_append_refuses_null_required_fields_and_unknown_columns(spark, db):
    table = f"{db}.snap"
    rows = _rows(spark, [("A", 0, 1, "2026-03-05", 1.0), ("B", 0, None, "2026-03-05", 2.0)])
    warehouse.append_rows(spark, rows, table, required=("inst_id", "ts"))
    assert _keys(spark.table(table)) == [("A", 0, 1)]
    with pytest.raises(warehouse.TableWriteError):
        warehouse.append_rows(spark, rows.withColumn("extra", F.lit(1)), table)
    with pytest.raises(warehouse.TableWriteError):
        warehouse.append_rows(spark, rows, f"{db}.missing")
    # Missing optional columns are written as nulls.
    warehouse.append_rows(spark, rows.where("inst_id = 'A'").drop("v").withColumn(
        "inst_id", F.lit("C")), table, required=("ts",))
    assert spark.table(table).where("inst_id = 'C' AND v IS NULL").count() == 1


def test_merge_adds_only_new_keys_and_is_idempotent(spark, db):
    table = f"{db}.snap"
    warehouse.append_rows(spark, _rows(spark, [("A", 0, 1, "2026-03-05", 1.0)]), table)
    source = _rows(spark, [("A", 0, 99, "2026-03-05", 9.0), ("A", 1, 2, "2026-03-05", 2.0),
                           ("B", 0, 3, "2026-03-05", 3.0)])
    warehouse.merge_new(spark, source, table)
    warehouse.merge_new(spark, source, table)
    assert _keys(spark.table(table)) == [("A", 0, 1), ("A", 1, 2), ("B", 0, 3)]


def test_rebuild_replaces_only_dates_in_range(spark):
    ensure_checkpoint_dir(spark)
    name, location = warehouse.scratch_database(spark, "wh_rebuild")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    table = f"{name}.snap"
    spark.sql(warehouse.create_table_sql(table, SCHEMA, ("date",)))
    old = _rows(spark, [("A", 0, 1, "2026-03-04", 1.0), ("A", 1, 2, "2026-03-05", 2.0),
                        ("A", 2, 3, "2026-03-06", 3.0), ("A", 3, 4, None, 4.0)])
    old.select(*[f.name for f in spark.table(table).schema.fields]).write.insertInto(table)
    new = _rows(spark, [("B", 1, 20, "2026-03-05", 2.5), ("B", 9, 90, "2026-03-09", 9.0)])
    for _ in range(2):
        warehouse.rebuild_dates(spark, new, table, "2026-03-05", "2026-03-06")
    assert sorted((r.inst_id, r.ts, r.date) for r in spark.table(table).collect()) == [
        ("A", 1, "2026-03-04"), ("A", 4, None), ("B", 20, "2026-03-05")]


def test_failed_writes_are_spooled_and_read_back_exactly(spark, tmp_path):
    rows = _rows(spark, [("A", 0, 1, "2026-03-05", 0.1), ("B", 5, 2, None, None)])
    attempts = []

    def failing(df):
        attempts.append(1)
        raise RuntimeError("warehouse unavailable")

    spool = str(tmp_path / "spool")
    assert warehouse.write_or_spool(rows, failing, spool, 7, retries=3, initial_delay=0.01) is False
    assert len(attempts) == 3
    back = warehouse.read_spooled(spark, f"{spool}/batch=7", SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_spool_replay_appends_missing_cycles_once_and_retires_files(spark, db, tmp_path):
    table = f"{db}.snap"
    warehouse.append_rows(spark, _rows(spark, [("A", 0, 1, "2026-03-05", 1.0)]), table)
    spool = tmp_path / "spool"
    spool.mkdir()

    def rec(inst, minute, ts):
        return {"inst_id": inst, "cycle_ts": (T0 + dt.timedelta(minutes=minute)).isoformat(),
                "ts": ts, "date": "2026-03-05", "v": 1.5}

    (spool / "snap_20260305_100000.json").write_text(json.dumps(rec("A", 0, 1)))
    # An older writer saved arrays, pretty-printed.
    (spool / "snap_20260305_100100.json").write_text(
        json.dumps([rec("B", 0, 2), rec("C", 0, 3)], indent=2))
    # A file cut off mid-write, made up for the test.
    (spool / "snap_20260305_100200.json").write_text('{"inst_id": "D", "cycle_')
    files = read_spool_dir(spark, str(spool))
    ledger = f"{db}.retired"
    done = warehouse.replay_spool(spark, files, {"snap": table}, ledger=ledger)
    assert sorted(r.inst_id for r in done.collect()) == ["B", "C"]
    again = warehouse.replay_spool(spark, read_spool_dir(spark, str(spool)), {"snap": table})
    assert again.count() == 0
    assert _keys(spark.table(table)) == [("A", 0, 1), ("B", 0, 2), ("C", 0, 3)]
    retired = {r.path.rsplit("/", 1)[-1] for r in spark.table(ledger).collect()}
    assert retired == {"snap_20260305_100000.json", "snap_20260305_100100.json"}


def test_spool_texts_that_hold_one_json_value(spark):
    # Damaged file contents, made up for the test.
    texts = ['{"inst_id": "A", "ts": 5}', "[]", '[{"ts": "7"}, {"inst_id": "B"}]', '{"ts": 1} trailing', "[1", "NaN", '"text"', "",
             '\n [\n {"ts": 2}\n]\n', '{"ts": NaN}']
    files = spark.createDataFrame([(f"{i}", "snap", t) for i, t in enumerate(texts)], "path string, prefix string, text string")
    found = sorted((r.path, r.pos, r.inst_id, r.ts, r.corrupt) for r in spool_records(files).collect() if not r.corrupt)
    assert found == [("0", 0, "A", 5, False), ("2", 0, None, 7, False), ("2", 1, "B", None, False), ("8", 0, None, 2, False)]
    assert sorted(r.path for r in spool_records(files).where("corrupt").collect()) == ["3", "4", "5", "6", "7", "9"]


def test_compaction_keeps_the_fullest_row_of_each_cycle(spark, db):
    table = f"{db}.snap"
    rows = [("A", 0, 1, None, 1.0), ("A", 0, 2, "2026-03-05", 2.0), ("A", 0, 3, None, None), ("B", 0, 1, None, None), ("C", 0, 4, None, 1.0),
            ("C", 0, 5, None, 3.0)]
    warehouse.append_rows(spark, _rows(spark, rows), table)
    done = warehouse.compact(spark, table, ["date", "v"])
    assert sorted((r.inst_id, r.ts, r.n_filled, r.n_rows) for r in done.collect()) == [("A", 2, 2, 3), ("B", 1, 0, 1), ("C", 5, 1, 2)]
    assert sorted((r.inst_id, r.ts, r.v) for r in spark.table(table).collect()) == [("A", 2, 2.0), ("B", 1, None), ("C", 5, 3.0)]
