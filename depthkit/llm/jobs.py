"""Jobs over the tables of a folder, each one operator with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthkit.llm import (
    byte_bpe, contamination, filter_audit, licenses, near_duplicates, packing, personal_data, quality, repeated_lines,
    resampling, sharding, token_files)
from depthkit.llm.tables import read_table
from depthkit.session import ensure_checkpoint_dir


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in 40 shards of near-equal bytes; equal texts stay together."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files to the shared folder and reads back a checksum of each."""
    folder = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4()}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder,
                                  tokenizer_path("word_bpe_49k.json"))
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to later documents, and a digest of what it keeps."""
    shorter = repeated_lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return shorter.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its least document id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage, and where it lies."""
    return contamination.find_overlaps(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of each document, whether it fails outright, and whether it is kept."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence phrases and notices in each document, with labels as comma-separated text."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of personal data in each document: counts by kind, a digest of the certain ones, and all as text."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["certain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["certain"])
    counts = [count_of(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of each document, and of the text that they give back."""
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2("packed", 256).alias("ids_sha256"),
                        F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble those of the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
