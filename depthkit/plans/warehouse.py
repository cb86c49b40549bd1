"""Warehouse operations on catalog tables: provision, guarded append, merge,
partition-scoped rebuild, spool fallback and spool replay.

Tables are Parquet tables in the session catalog. Parquet tables do not enforce
NOT NULL, so required fields are checked on every append instead.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depthkit import CYCLE_KEY, schemas
from depthkit.session import checkpoint_root, kept
from depthkit.sources.spool import spool_records


SPOOL_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class TableWriteError(RuntimeError):
    """An append that cannot go ahead: missing table or unknown columns."""


def _column_sql(field) -> str:
    comment = field.metadata.get("comment")
    text = f"`{field.name}` {field.dataType.simpleString()}"
    if not field.nullable:
        text += " NOT NULL"
    if comment:
        text += " COMMENT '" + comment.replace("'", "\\'") + "'"
    return text


def create_table_sql(name: str, schema: StructType, partitioned_by: tuple[str, ...] = ()) -> str:
    cols = ", ".join(_column_sql(f) for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    return f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part}"


def provision_tables(spark: SparkSession, database: str, location: str | None = None,
                     tables: dict[str, StructType] | None = None) -> list[str]:
    """Create the database and any missing table; existing tables are never touched.

    Returns the names of the tables created by this call.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    created = []
    for name, schema in (tables or schemas.TABLE_SCHEMAS).items():
        full = f"{database}.{name}"
        if not spark.catalog.tableExists(full):
            spark.sql(create_table_sql(full, schema))
            created.append(full)
    return created


def describe_tables(spark: SparkSession, database: str,
                    tables: dict[str, StructType] | None = None) -> DataFrame:
    """One row per top-level column of each table, in table order.

    Names and types come from the catalog; `nullable` is the declared one, since
    Parquet tables store every column as nullable.
    """
    rows = []
    for name, declared in (tables or schemas.TABLE_SCHEMAS).items():
        actual = spark.table(f"{database}.{name}").schema
        for pos, field in enumerate(actual.fields):
            decl = declared[field.name] if field.name in declared.fieldNames() else field
            rows.append((name, pos, field.name, field.dataType.simpleString(), decl.nullable))
    return spark.createDataFrame(
        rows, "table_name string, position bigint, column_name string, data_type string, "
              "nullable boolean")


def append_rows(spark: SparkSession, df: DataFrame, table: str,
                required: tuple[str, ...] | None = None) -> DataFrame:
    """Append `df` to an existing table under its schema; return the refused rows.

    Fails when the table is missing or `df` has columns the table lacks. Rows with
    a null required field are refused (not written). Missing optional columns are
    written as nulls.
    """
    if not spark.catalog.tableExists(table):
        raise TableWriteError(f"table {table} does not exist")
    target = spark.table(table).schema
    unknown = sorted(set(df.columns) - set(target.fieldNames()))
    if unknown:
        raise TableWriteError(f"columns unknown to {table}: {unknown}")
    base = table.rsplit(".", 1)[-1]
    required = required if required is not None else schemas.REQUIRED_COLUMNS.get(base, ())
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields]
    df.where(ok).select(*cols).write.insertInto(table)
    return df.where(~ok)


def merge_new(spark: SparkSession, source: DataFrame, table: str,
              keys: tuple[str, ...] = CYCLE_KEY) -> None:
    """Insert the source rows whose key the table does not hold yet; never update.

    Merging the same source again adds nothing, so retried runs are harmless.
    """
    held = spark.table(table).select(*keys).where(
        F.col(keys[0]).isNotNull()).dropDuplicates()
    append_rows(spark, source.join(held, list(keys), "left_anti"), table)


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Overwrite the partitions of `table` that `rows` fall in, and no others."""
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(table).schema.fields])
         .write.insertInto(table, overwrite=True))
    finally:
        spark.conf.set(mode_key, previous)


def revise_cycles(spark: SparkSession, rows: DataFrame, keys: DataFrame, table: str) -> dict[str, int]:
    """Makes a table partitioned by `cycle_date` hold exactly `rows` for the cycles in `keys`.

    Returns how many cycles were `inserted`, `replaced` and `removed`; the first two are counted by the
    write itself. Dates that held none of the cycles are appended to, and only the others are written
    anew, so a day of new cycles costs no more than itself. Revising twice gives the same table.
    """
    dates = [r[0] for r in keys.select("cycle_date").distinct().collect()]  # a few days in a usual run
    if not dates:
        return {"inserted": 0, "replaced": 0, "removed": 0}
    target = spark.table(table).where(F.col("cycle_date").isin(dates))
    held = target.select(*CYCLE_KEY, "cycle_date").join(keys.select(*CYCLE_KEY), list(CYCLE_KEY), "left_semi").distinct()
    lost = held.join(rows.select(*CYCLE_KEY, F.lit(True).alias("stays")), list(CYCLE_KEY), "left")
    lost = dict(lost.groupBy("cycle_date").agg(F.count_if(F.col("stays").isNull())).collect())
    gone, old_dates = sum(lost.values()), list(lost)
    rows = rows.withColumn("new", F.lit(True))

    def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
        written = Observation()
        new = F.col("new")
        return df.observe(written, F.count_if(new & F.col("held").isNull()).alias("inserted"),
                          F.count_if(new & F.col("held")).alias("replaced")), written

    names = spark.table(table).columns
    done = []
    if old_dates:
        others = (target.where(F.col("cycle_date").isin(old_dates)).join(keys.select(*CYCLE_KEY), list(CYCLE_KEY), "left_anti")
                  .withColumns({"held": F.lit(True), "new": F.lit(False)}))
        marked = rows.where(F.col("cycle_date").isin(old_dates)).join(
            held.select(*CYCLE_KEY, F.lit(True).alias("held")), list(CYCLE_KEY), "left")
        whole = kept(marked.unionByName(others))
        left = {r[0] for r in whole.select("cycle_date").distinct().collect()}
        df, written = counted(whole)
        replace_partitions(spark, df, table)
        done.append(written)
        for date in set(old_dates) - left:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (cycle_date = '{date}')")
    if set(dates) - set(old_dates):
        df, written = counted(rows.where(~F.col("cycle_date").isin(old_dates)).withColumn("held", F.lit(None).cast("boolean")))
        df.select(names).write.insertInto(table)
        done.append(written)
    return {"removed": gone} | {c: sum(w.get[c] for w in done) for c in ("inserted", "replaced")}


def rebuild_dates(spark: SparkSession, rows: DataFrame, table: str, first: str, last: str) -> None:
    """Replace the `date` partitions of `table` in [first, last] with `rows` of those dates.

    Other partitions are untouched. Rerunning gives the same table. The new rows
    replace their dates with a dynamic partition overwrite first; only then are
    dates of the range that no longer have rows dropped, so a run that stops
    half-way never leaves a date of the range empty that should hold rows. The
    rows are computed once, so both steps see the same ones.
    """
    in_range = F.col("date").between(F.lit(first), F.lit(last))
    new = kept(rows.where(in_range))
    replace_partitions(spark, new, table)
    # One row per date of the range: the list is bounded by the range, not the data.
    filled = {r[0] for r in new.select("date").distinct().collect()}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = spec.split("=", 1)[1]
        if first <= value <= last and value not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date = '{value}')")


def compact(spark: SparkSession, table: str, fields: Sequence[str]) -> DataFrame:
    """Rewrites a table to one row for each cycle: the one with most of `fields` filled, then the latest ts.

    The rows go to a new table, which takes the old one's place by renaming; until then the old one
    stays as it is. Returns each cycle's `ts`, `n_filled`, and `n_rows` before the rewrite.
    """
    filled = sum(F.col(field).isNotNull().cast("bigint") for field in fields)
    rows = spark.table(table).select(F.struct("*").alias("row"), *CYCLE_KEY, "ts", filled.alias("n_filled"))
    best = kept(rows.groupBy(*CYCLE_KEY).agg(F.max_by("row", F.struct("n_filled", "ts")).alias("row"),
                                             F.max("n_filled").alias("n_filled"), F.count(F.lit(1)).alias("n_rows")))
    new, old = f"{table}_{uuid.uuid4().hex[:8]}", f"{table}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {new} LIKE {table}")
    best.select("row.*").write.insertInto(new)
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
    spark.sql(f"DROP TABLE {old}")
    return best.select(*CYCLE_KEY, "row.ts", "n_filled", "n_rows")


def attempt(action: Callable[[], None], retries: int = 3, initial_delay: float = 1.0) -> str | None:
    """Run `action` up to `retries` times with doubling waits. Returns None, or the last error's text."""
    for number in range(retries):
        try:
            action()
            return None
        except Exception as e:
            error = f"{type(e).__name__}: {e}"
            if number < retries - 1:
                time.sleep(initial_delay * (2 ** number))
    return error


def save_spooled(df: DataFrame, folder: str) -> None:
    """Save rows as JSON, as `read_spooled` reads them."""
    df.write.mode("overwrite").option("timestampFormat", SPOOL_TIME).json(folder)


def write_or_spool(df: DataFrame, write: Callable[[DataFrame], None], spool_dir: str,
                   batch_id: int, retries: int = 3, initial_delay: float = 1.0) -> bool:
    """Try `write(df)` up to `retries` times with doubling waits; on final failure save
    the rows as JSON under `spool_dir/batch=<id>` and return False instead of failing."""
    if attempt(lambda: write(df), retries, initial_delay) is None:
        return True
    save_spooled(df, f"{spool_dir.rstrip('/')}/batch={batch_id}")
    return False


def read_spooled(spark: SparkSession, spool_dir: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema)
            .option("timestampFormat", SPOOL_TIME)
            .json(spool_dir))


def replay_spool(spark: SparkSession, files: DataFrame, targets: dict[str, str],
                 default_inst: str | None = None, ledger: str | None = None) -> DataFrame:
    """Append spooled records to their tables, skipping cycles already written.

    `targets` maps a file prefix to a table. A record lacking inst_id takes
    `default_inst` (none: the record is skipped); lacking cycle_ts, it takes its
    ts as epoch milliseconds. Per (table, cycle) the record of the first path in
    path order, then lowest position, is appended. Returns the appended records
    (table_name, inst_id, cycle_ts, ts, path); the result is checkpointed before
    any write, so it stays what this run appended. Table names are given without
    their database. With `ledger`, the paths whose records are all in their tables
    are recorded there as retired, and retired files are not read again; corrupt
    files are never retired.
    """
    if ledger and spark.catalog.tableExists(ledger):
        files = files.join(spark.table(ledger).select("path"), "path", "left_anti")
    recs = spool_records(files)
    prefix_map = F.create_map(*[x for p, t in targets.items() for x in (F.lit(p), F.lit(t))])
    resolved = recs.where(~F.col("corrupt")).select(
        "path", "pos", "record", "ts",
        F.element_at(prefix_map, F.col("prefix")).alias("table_name"),
        F.coalesce(F.col("inst_id"), F.lit(default_inst).cast("string")).alias("inst_id"),
        F.coalesce(F.col("cycle_ts"), F.timestamp_millis(F.col("ts"))).alias("cycle_ts"))
    keyed = resolved.where(F.col("table_name").isNotNull() & F.col("inst_id").isNotNull()
                           & F.col("cycle_ts").isNotNull())
    first = (keyed.groupBy("table_name", *CYCLE_KEY)
             .agg(F.min(F.struct("path", "pos", "record", "ts")).alias("r"))
             .select("table_name", *CYCLE_KEY, "r.*"))
    parts = []
    for table in sorted(set(targets.values())):
        held = spark.table(table).select(*CYCLE_KEY).dropDuplicates()
        parts.append(first.where(F.col("table_name") == table)
                     .join(held, list(CYCLE_KEY), "left_anti"))
    todo = parts[0]
    for p in parts[1:]:
        todo = todo.unionByName(p)
    todo = kept(todo)
    for table in sorted(set(targets.values())):
        schema = spark.table(table).schema
        decoded = F.from_json(F.col("record"), schema)
        rows = (todo.where(F.col("table_name") == table)
                .select(decoded.alias("x"), *CYCLE_KEY)
                .select(*[F.col(c) for c in CYCLE_KEY],
                        *[F.col(f"x.{f.name}") for f in schema.fields if f.name not in CYCLE_KEY]))
        append_rows(spark, rows, table, required=CYCLE_KEY)
    if ledger:
        committed = _committed_paths(spark, recs, targets, default_inst)
        committed.write.mode("append").saveAsTable(ledger)
    return todo.select(F.substring_index("table_name", ".", -1).alias("table_name"), *CYCLE_KEY, "ts", "path")


def _committed_paths(spark, recs: DataFrame, targets: dict[str, str],
                     default_inst: str | None) -> DataFrame:
    """Paths all of whose records now have their cycle in the target table."""
    held = None
    for prefix, table in targets.items():
        h = spark.table(table).select(*CYCLE_KEY).dropDuplicates().withColumn("prefix",
                                                                              F.lit(prefix))
        held = h if held is None else held.unionByName(h)
    keyed = recs.select("path", "prefix", "corrupt",
                        F.coalesce("inst_id", F.lit(default_inst).cast("string")).alias("inst_id"),
                        F.coalesce("cycle_ts", F.timestamp_millis("ts")).alias("cycle_ts"))
    done = keyed.join(held.withColumn("_held", F.lit(True)), ["prefix", *CYCLE_KEY], "left")
    return (done.groupBy("path")
            .agg(F.bool_and(~F.col("corrupt") & F.coalesce("_held", F.lit(False))).alias("ok"))
            .where("ok").select("path", F.current_timestamp().alias("retired_at")))


def scratch_database(spark: SparkSession, stem: str) -> tuple[str, str]:
    """A new database name and its folder under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    tag = uuid.uuid4().hex[:10]
    return f"{stem}_{tag}", f"{root.rstrip('/')}/{stem}_{tag}"
