"""Corpus table helpers and document column expressions shared by all operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `conversations` or `embeddings` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Encode the text as valid UTF-8, so the bytes 0xFE and 0xFF are safe to use as sentinels."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def document_id() -> Column:
    """Return `doc_id` as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks of `block_bytes` needed to hold the texts (at least one)."""
    total_bytes = docs.select(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to `size` rows by hashing their unique `key`."""
    key_hash = F.xxhash64(key)
    # Pre-filter so that the final task does not receive many times `size` rows.
    stride = max(rows.count() // (2 * size), 1)
    return (
        rows.filter(F.pmod(key_hash, F.lit(stride)) == 0).orderBy(key_hash).limit(size)
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text` and recompute `n_chars` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))
