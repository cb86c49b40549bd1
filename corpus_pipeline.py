"""Turns raw documents into packed training windows, stage by stage.

Each stage reads what the one before it kept, and all but the last return documents with the columns
they came with. `run` writes every stage's result to the shared checkpoint folder, so a failed run
loses one stage at most and no plan grows over several of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit.llm import contamination, near_duplicates, packing, quality, repeated_lines
from depthkit.llm.jobs import tokenizer_path
from depthkit.llm.tables import read_table
from depthkit.session import ensure_checkpoint_dir


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return without(docs, quality.judge_documents(docs).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that three documents or more share out of all but one; `n_chars` follows the text."""
    shorter = repeated_lines.drop_repeated_lines(docs).select(docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each class of near copies, once."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return without(docs, classes.where("doc_id <> class_id")).dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that share a passage with a benchmark item."""
    return without(docs, contamination.find_overlaps(docs, read_table(spark, data_dir, "benchmark")))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of what is left into training windows."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed windows of the `documents` table in a folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
