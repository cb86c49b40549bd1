"""Snapshot and depth-summary streams over landed responses.

Responses land as files; the stream reads them with the declared schema and,
per micro-batch (`foreachBatch`):

1. lands the batch's rows under `landed/batch_id=<n>/cycle_date=<d>/`;
2. takes the cycles the batch touched and re-derives them from every landed row
   of their dates (feeds of one cycle may land in different batches, days
   apart, be re-delivered or be answered again);
3. writes, per touched cycle, its snapshot row, its depth row and its rejects as
   a new version under `<table>/batch_id=<n>/`, with a tombstone when a cycle no
   longer has any.

Every folder of batch n is overwritten when batch n runs again, so a restart
from the checkpoint never duplicates or loses a cycle. A table's current rows
are the latest version of each cycle (`current_rows`). A failed table write is
retried, then spooled under `spool/<table>/batch=<n>` and replayed once, as that
batch's version, when the stream next starts. With "alerts" among the outputs, the stream
also keeps alerts of failed fetches, conversions and writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from depthkit import CYCLE_KEY, schemas
from depthkit.functions.clock import utc_date
from depthkit.plans import core, quality, warehouse

TABLES = ("market_snapshot", "depth_summary")
ALERTS = StructType([*schemas.KEY_FIELDS, StructField("fetch_id", LongType()),
                     *[StructField(name, StringType()) for name in ("feed", "kind", "detail")]])
FAILED_WRITES = StructType([*schemas.KEY_FIELDS, *[StructField(name, StringType())
                                                   for name in ("table_name", "date", "detail")]])


def response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop-supported file system; [] if absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def _cycle_date() -> F.Column:
    return utc_date(F.unix_millis("cycle_ts"))


@dataclass
class CycleIngestion:
    """State folders and per-batch logic of the ingestion stream rooted at `root`."""

    spark: SparkSession
    root: str
    outputs: tuple[str, ...] = TABLES
    clustered: bool = True

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- per batch ------------------------------------------------------------
    def save(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        error = warehouse.attempt(lambda: self.save(df, name, batch_id), initial_delay=0.05)
        if error is None:
            return
        warehouse.save_spooled(df, f"{self.path('spool')}/{name}/batch={batch_id}")
        if "alerts" in self.outputs:
            (df.where("_live").select(*CYCLE_KEY, F.lit(name).alias("table_name"), _cycle_date().alias("date"),
                                      F.lit(error).alias("detail"))
             .write.mode("overwrite").parquet(f"{self.path('failed_writes')}/{name}-{batch_id}"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        (batch.withColumn("cycle_date", _cycle_date())
         .write.mode("overwrite").partitionBy("cycle_date")
         .parquet(f"{self.path('landed')}/batch_id={batch_id}"))
        touched = batch.select(*CYCLE_KEY, _cycle_date().alias("cycle_date")).dropDuplicates()
        # The dates touched by one micro-batch are few; they prune the landed scan.
        dates = [r[0] for r in touched.select("cycle_date").distinct().collect()]
        if not dates:
            return
        landed_schema = StructType(list(schemas.RESPONSES.fields) + [
            StructField("batch_id", LongType()), StructField("cycle_date", StringType())])
        landed = (spark.read.schema(landed_schema)
                  .option("basePath", self.path("landed")).parquet(self.path("landed"))
                  .where(F.col("cycle_date").isin(dates) & (F.col("batch_id") <= batch_id)))
        rows = landed.join(touched.drop("cycle_date"), list(CYCLE_KEY), "left_semi").drop(
            "batch_id", "cycle_date")
        cycles = quality.results(quality.classified_cycles(rows), self.clustered,
                                 summarised="depth_summary" in self.outputs).persist()
        try:
            keys = cycles.select(*CYCLE_KEY)
            if "market_snapshot" in self.outputs:
                snaps = core.snapshots_from(cycles.where("complete"))
                self._write(self._versions(keys, snaps), "market_snapshot", batch_id)
            if "depth_summary" in self.outputs:
                self._write(self._versions(keys, core.summaries_from(cycles)), "depth_summary", batch_id)
            self._write(self._versions(keys, quality.rejects(rows, cycles)), "rejects", batch_id)
            if "alerts" in self.outputs:
                self._write(self._versions(keys, quality.alerts(rows, cycles)), "alerts", batch_id)
        finally:
            cycles.unpersist()

    @staticmethod
    def _versions(keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Rows of the touched cycles plus a tombstone for touched cycles without one."""
        return keys.join(rows.withColumn("_live", F.lit(True)), list(CYCLE_KEY), "left")

    # -- start-up ------------------------------------------------------------------
    def replay_spool(self) -> None:
        """Write spooled batches back as their batch's version; keep a ledger."""
        for name in (*self.outputs, "rejects"):
            spool = self.path(f"spool/{name}")
            replayed = list_dir(self.spark, self.path(f"spool_ledger/{name}"))
            for entry in sorted(list_dir(self.spark, spool)):
                if not entry.startswith("batch=") or entry in replayed:
                    continue
                batch_id = int(entry.split("=", 1)[1])
                schema = self._version_schema(name)
                rows = warehouse.read_spooled(self.spark, f"{spool}/{entry}", schema)
                rows.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")
                ledger = self.path(f"spool_ledger/{name}/{entry}")
                self.spark.createDataFrame([(entry,)], "batch string").write.mode(
                    "overwrite").parquet(ledger)

    def _version_schema(self, name: str) -> StructType:
        fields = (schemas.SNAPSHOT_FLAT.fields if name == "market_snapshot" else
                  schemas.REJECTS_TABLE.fields if name == "rejects" else
                  ALERTS.fields if name == "alerts" else
                  schemas.KEY_FIELDS + schemas.STAMP_FIELDS + schemas.STAT_FIELDS
                  + (schemas.CLUSTER_FIELDS if self.clustered else []))
        return StructType(list(fields) + [StructField("_live", schemas.BOOL)])

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None
              ) -> StreamingQuery:
        self.replay_spool()
        trigger = trigger or {"processingTime": "60 seconds"}
        return (stream.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    # -- reading -----------------------------------------------------------------
    def current_rows(self, name: str) -> DataFrame:
        """The latest version of every cycle of table `name` (or "rejects"), without tombstones."""
        schema = StructType(list(self._version_schema(name).fields)
                            + [StructField("batch_id", LongType())])
        versions = (self.spark.read.schema(schema)
                    .option("basePath", self.path(name)).parquet(self.path(name)))
        latest = Window.partitionBy(*CYCLE_KEY).orderBy(F.col("batch_id").desc())
        return (versions.withColumn("_rank", F.rank().over(latest))
                .where((F.col("_rank") == 1) & F.col("_live"))
                .drop("_rank", "_live", "batch_id"))

    def alerts(self) -> DataFrame:
        """Failed fetches and conversions, and a row of kind `write` for each table and UTC date of cycles
        that lost a write: its reason, and how many rows went to the spool instead.

        Needs "alerts" among the outputs. An alert that later responses make void is gone."""
        events = self.current_rows("alerts").withColumns({
            "table_name": F.lit(None).cast("string"), "date": F.lit(None).cast("string"), "n_rows": F.lit(None).cast("long")})
        if not list_dir(self.spark, self.path("failed_writes")):
            return events
        failed = (self.spark.read.schema(FAILED_WRITES).option("recursiveFileLookup", "true").parquet(self.path("failed_writes"))
                  .groupBy("table_name", "date")
                  .agg(F.max("detail").alias("detail"), F.count_distinct(*CYCLE_KEY).alias("n_rows")))
        return events.unionByName(failed.withColumn("kind", F.lit("write")), allowMissingColumns=True)
