"""Directory trees with one JSON file per snapshot, the interchange format used by other tools.

Tasks write, list and read the files through Arrow filesystems: local or mounted directories, HDFS,
S3, GCS and Azure. The file listing always stays distributed. The lake itself packs snapshots into
Parquet, because one storage request per snapshot is the bottleneck of this layout.
"""

import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.sources import files

# Object store writes are atomic. These filesystems expose partially written files.
_SCHEMES_NEEDING_RENAME = ("local", "hdfs")
_FILES_PER_BATCH = 256
_ENTRY_SCHEMA = pa.schema(
    {"object_key": pa.string(), "seconds": pa.int64(), "is_file": pa.bool_()}
)
_ENTRY_COLUMNS = "object_key string, seconds bigint, is_file boolean"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def write_files(snapshots: DataFrame, root: str) -> int:
    """Write each `payload` to its `object_key` under `root` and return the number of files written.

    Other files are untouched, and task retries are idempotent. In a local or mounted directory a
    file's mtime is set to `modified_at`, in whole seconds; other stores keep the write time. A key
    that would escape `root` raises an error.
    """
    root = files.qualify_path(snapshots.sparkSession, root)
    file_system, base_path = _resolve_filesystem(root)
    file_system.create_dir(base_path)
    mtime = F.timestamp_diff("SECOND", F.expr(_EPOCH), "modified_at")
    documents = snapshots.select("object_key", F.col("payload").cast("binary"), mtime)
    file_counts = documents.mapInArrow(partial(_write_batches, root), "files bigint")
    return file_counts.agg(F.zeroifnull(F.sum("files"))).first()[0]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root`, with the relative path as `object_key` and `modified_at` in UTC.

    The top two levels are listed one at a time to spread the recursive listing over many tasks.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"No folder at {root}")
    root = files.qualify_path(spark, root)
    entries = spark.sql("SELECT '' AS object_key, 0L AS seconds, false AS is_file")
    for recursive in (False, False, True):
        listing = entries.mapInArrow(
            partial(_list_entries, root, recursive), _ENTRY_COLUMNS
        )
        entries = listing.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    modified_at = F.timestamp_add("SECOND", "seconds", F.expr(_EPOCH))
    return entries.filter("is_file").select(
        "object_key", modified_at.alias("modified_at")
    )


def with_payloads(listing: DataFrame, root: str) -> DataFrame:
    """Add the content of each row's file as `payload`."""
    read_payloads = partial(_read, files.qualify_path(listing.sparkSession, root))
    df = listing.mapInArrow(read_payloads, f"{listing.schema.toDDL()}, payload binary")
    return df.withColumn("payload", F.col("payload").cast("string"))


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", root), safe=":/@"))


def _write_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)
    needs_rename = file_system.type_name in _SCHEMES_NEEDING_RENAME
    created_dirs = set()
    for batch in batches:
        for key, payload, mtime in zip(*batch.columns):
            if {"", ".", ".."} & set(key.as_py().split("/")):
                raise ValueError(f"{key.as_py()!r} is no plain path within the tree.")
            final_path = write_path = f"{base_path}/{key.as_py()}"
            if needs_rename:
                parent_dir = final_path.rpartition("/")[0]
                if parent_dir not in created_dirs:
                    file_system.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                write_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(write_path, compression=None) as stream:
                stream.write(payload.as_buffer())
            if file_system.type_name == "local":
                os.utime(write_path, (mtime.as_py(), mtime.as_py()))
            if needs_rename:
                file_system.move(write_path, final_path)
        yield pa.record_batch({"files": [len(batch)]})


def _list_entries(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and expand each directory into its contents."""
    file_system, base_path = _resolve_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_ENTRY_SCHEMA)
        child_entries = (
            (
                entry.path[len(base_path) + 1 :],
                (entry.mtime_ns or 0) // 10**9,
                entry.is_file,
            )
            for row in batch.to_pylist()
            if not row["is_file"]
            for entry in file_system.get_file_info(
                FileSelector(
                    f"{base_path}/{row['object_key']}".rstrip("/"), recursive=recursive
                )
            )
        )
        while entries := list(islice(child_entries, _FILES_PER_BATCH)):
            yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def _read(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_filesystem(root)

    def read_file(key: str) -> bytes:
        with file_system.open_input_stream(
            f"{base_path}/{key}", compression=None
        ) as stream:
            return stream.read()

    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(offset, _FILES_PER_BATCH)
            payloads = pa.array(
                map(read_file, chunk["object_key"].to_pylist()), pa.binary()
            )
            yield chunk.append_column("payload", payloads)
