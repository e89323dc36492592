"""Plain partitioned Parquet tables whose writes are safe to retry after an interruption.

A table supports one writer at a time, and reads never modify it. It has two directories, `a` and
`b`. A full overwrite goes to the inactive one and commits by writing a `_COMPLETE` marker with an
increasing version number. Until the commit, or if the write fails, readers see the old version.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroseries.operators.skew import KeyFilter, broadcast_if_small
from macroseries.sources import files
from macroseries.sources.sql_names import CatalogTable
from macroseries.sources.workspace import cached

COMPRESSION = "zstd"
# `replace` does a full overwrite if changed partitions hold at least this fraction of the bytes.
_FULL_REWRITE_THRESHOLD = 0.9
# Rows carried over without a shuffle land in separate files from the new rows. Reclustering the
# whole table every N versions bounds the file count per partition.
_RECLUSTER_EVERY = 4


class _TableState(NamedTuple):
    """A table's version (its full overwrite count) and any pending partitions still to copy in."""

    version: int
    pending: str = ""
    partitions: Sequence[str] = ()


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with an explicit schema and layout.

    Attributes:
        schema: the schema as a DDL string, including partition columns.
        partition_by: the partition columns. Values must be non-null dates, numbers or simple
            strings, with cardinality low enough to list.
        cluster_by: additional columns used to co-locate rows with equal values.
        sort_by: the sort order within each partition and cluster.
        initial: seed data returned until the table is first written; empty by default.
        published: whether reading before the first write raises an error instead.
        sql_name: the catalog table whose location is kept in sync with this table.
        row_group_bytes: the Parquet row group size, if not the default.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    initial: DataFrame | None = None
    published: bool = False
    sql_name: CatalogTable | None = None
    row_group_bytes: int | None = None

    def is_written(self) -> bool:
        """Return whether a full write has been committed. Uncommitted files are never read."""
        return self._version() > 0

    def folder(self) -> str:
        """Return the current version's directory, which any Parquet reader can read."""
        return self._folder(self._version())

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, listing and scanning only `partitions` (from `partitions_of`) if given.

        Files are listed eagerly, and listed again after a concurrent commit. A query that runs
        after a later write has replaced those files fails; it never sees a mix of versions.
        """
        state = self._state()
        while True:
            df = self._rows(state, partitions)
            previous_state = state
            state = self._state()
            if state == previous_state:
                return df

    def read_by_name(self) -> DataFrame:
        """Read the table through the catalog, registering it first if it is missing."""
        if not self.spark.catalog.tableExists(str(self.sql_name)):
            self.read()
            self._update_catalog()
        return self.spark.table(str(self.sql_name))

    def store_initial(self) -> None:
        """Write the `initial` rows, unless the table has been written already."""
        if not self.is_written():
            self.overwrite(self.read())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct relative partition paths of `rows`, sorted."""
        return sorted(
            "/".join(
                f"{name}={value}" for name, value in zip(self.partition_by, values)
            )
            for values in rows.select(*self.partition_by).distinct().collect()
        )

    def overwrite(self, rows: DataFrame, recluster: bool = True) -> None:
        """Overwrite the whole table, dropping any partitions not present in `rows`.

        Without `recluster` there is no shuffle, and every task writes a file to each partition
        it has rows for. This suits data read from a table with the same layout.
        """
        version = self._recover() + 1
        writer = self._writer(
            self._clustered(rows) if recluster else rows.select(self._columns)
        )
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(self._folder(version), mode="overwrite")
        self._mark_complete(version)
        self._update_catalog()

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. This is not idempotent, so readers must tolerate duplicates."""
        if self._recover():
            self._publish(self._clustered(rows), "append")
        else:
            self.overwrite(self.read().unionByName(rows))

    def rewrite(
        self,
        affected: DataFrame | list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions by applying `transform` to their existing rows.

        `affected` is a list of partition paths or a DataFrame of rows in those partitions.
        `transform` must not add rows to other partitions. On the first write it receives all
        `initial` rows, and must pass unaffected ones through.

        Spark replaces partitions one at a time, so an interruption could lose the only copy of
        some rows. The new rows are therefore first written to a pending directory. Readers use
        that directory until this writer or the next has copied the rows into the table.
        """
        if not (version := self._recover()):
            self.overwrite(transform(self.read()))
            return
        partitions = (
            affected if isinstance(affected, list) else self.partitions_of(affected)
        )
        if not partitions:
            return
        state = _TableState(version, f"pending-{uuid.uuid4().hex}", partitions)
        existing = self._scan(self._folder(version), partitions)
        self._writer(self._clustered(transform(existing))).parquet(
            f"{self.path}/{state.pending}"
        )
        self._record(state)
        self._copy_in(state)
        files.delete_run_folder(self.spark, f"{self.path}/{state.pending}")

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], outline: DataFrame | None = None
    ) -> None:
        """Upsert `rows` on `keys`, which must determine each row's partition.

        Pass their key and partition columns as `outline` so that `rows` is evaluated only once.
        """
        outline = rows if outline is None else outline

        def merge(existing: DataFrame) -> DataFrame:
            retained = existing.join(
                broadcast_if_small(outline.select(*keys)), list(keys), "left_anti"
            )
            return retained.unionByName(rows.select(self._columns))

        self.rewrite(outline, merge)

    def replace(
        self, key_filter: KeyFilter, rows: DataFrame, recluster: bool = True
    ) -> None:
        """Replace all rows matching `key_filter` with `rows`. Neither side may have duplicates.

        Only partitions that differ are rewritten. Identical rows cancel out in a 64-bit XOR
        checksum, so detecting changes shuffles no rows. If nearly all of the table is affected,
        it is written once as a new version instead of twice in place. In that case rows outside
        `key_filter` are not shuffled, and without `recluster` neither are `rows`, except during
        periodic reclustering.
        """
        rows = rows.select(self._columns)
        if not self.is_written():
            self.overwrite(key_filter.others(self.read()).unionByName(rows))
            return
        checksum = F.bit_xor(F.xxhash64(*self._columns, *map(F.isnull, self._columns)))
        with cached(rows):
            combined_df = key_filter.matching(self.read()).union(rows)
            diff_df = combined_df.groupBy(*self.partition_by).agg(
                (checksum != 0).alias("differs")
            )
            partitions = self.partitions_of(diff_df.filter("differs"))
            if not self._is_nearly_all(partitions):
                new_df = rows.filter(self._lies_in(partitions))
                self.rewrite(
                    partitions,
                    lambda existing: key_filter.others(existing).union(new_df),
                )
            elif self._recover() % _RECLUSTER_EVERY:
                new_df = self._clustered(rows) if recluster else rows
                self.overwrite(
                    key_filter.others(self.read()).union(new_df), recluster=False
                )
            else:
                self.overwrite(key_filter.others(self.read()).union(rows))

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _columns(self) -> list[str]:
        return self._struct.names

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'a' if version % 2 else 'b'}"

    def _version(self) -> int:
        markers = (
            files.read_marker(self.spark, f"{self._folder(n)}/_COMPLETE")
            for n in (1, 2)
        )
        return max(int(marker or 0) for marker in markers)

    def _state(self) -> _TableState:
        version = self._version()
        rewrite_marker = files.read_marker(
            self.spark, f"{self._folder(version)}/_REWRITE"
        )
        return _TableState(version, *json.loads(rewrite_marker or "[]"))

    def _mark_complete(self, version: int) -> None:
        files.write_marker(
            self.spark, f"{self._folder(version)}/_COMPLETE", str(version)
        )

    def _record(self, state: _TableState) -> None:
        marker_path = f"{self._folder(state.version)}/_REWRITE"
        files.write_marker(
            self.spark, marker_path, json.dumps([state.pending, state.partitions])
        )

    def _rows(self, state: _TableState, partitions: Sequence[str] | None) -> DataFrame:
        if not state.version:
            if self.published:
                raise FileNotFoundError(f"No finished table at {self.path}")
            return self._no_rows() if self.initial is None else self.initial
        df = self._scan(self._folder(state.version), partitions)
        if not state.partitions:
            return df
        pending_df = self._scan(f"{self.path}/{state.pending}", partitions)
        return df.filter(~self._lies_in(state.partitions)).union(pending_df)

    def _recover(self) -> int:
        """Finish any interrupted rewrite or catalog update and return the table's version."""
        state = self._state()
        if state.partitions:
            self._copy_in(state)
        elif state.version:
            self._update_catalog()
        return state.version

    def _copy_in(self, state: _TableState) -> None:
        data_dir = self._folder(state.version)
        pending_dir = f"{self.path}/{state.pending}"
        self._publish(self._scan(pending_dir, None), "overwrite")
        # Dynamic partition overwrite skips partitions with no rows left, so clear them explicitly.
        empty_partitions = set(state.partitions) - set(
            self._present(pending_dir, state.partitions)
        )
        for partition in self._present(data_dir, sorted(empty_partitions)):
            empty_df = self._no_rows().drop(*self.partition_by)
            empty_df.write.parquet(f"{data_dir}/{partition}", mode="overwrite")
        self._record(state._replace(partitions=[]))
        self._update_catalog()

    def _publish(self, rows: DataFrame, mode: str) -> None:
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder(), mode=mode)

    def _update_catalog(self) -> None:
        if self.sql_name:
            self.sql_name.point_to(self.spark, self.folder(), self._struct)

    def _is_nearly_all(self, partitions: Sequence[str]) -> bool:
        data_dir = self.folder()
        existing = self._present(data_dir, partitions)
        affected_bytes = sum(
            files.size(self.spark, f"{data_dir}/{name}") for name in existing
        )
        return bool(
            existing
        ) and affected_bytes >= _FULL_REWRITE_THRESHOLD * files.size(
            self.spark, data_dir
        )

    def _lies_in(self, partitions: Sequence[str]) -> Column:
        path_segments = [
            F.concat(F.lit(f"{name}="), name) for name in self.partition_by
        ]
        return F.concat_ws("/", *path_segments).isin(*partitions)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        # Unlike a repartition, a rebalance splits a large partition over many tasks and files.
        return rows.select(self._columns).hint(
            "rebalance", *self.partition_by, *self.cluster_by
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_df = rows.sortWithinPartitions(
            *self.partition_by, *self.cluster_by, *self.sort_by
        )
        options = (
            {"parquet.block.size": self.row_group_bytes} if self.row_group_bytes else {}
        )
        writer = sorted_df.write.partitionBy(*self.partition_by)
        return writer.options(compression=COMPRESSION, **options)

    def _present(self, root: str, partitions: Sequence[str]) -> list[str]:
        return [
            name for name in partitions if files.exists(self.spark, f"{root}/{name}")
        ]

    def _scan(self, root: str, partitions: Sequence[str] | None) -> DataFrame:
        if partitions is None:
            paths = [root]
        else:
            paths = [f"{root}/{name}" for name in self._present(root, partitions)]
        if not paths:
            return self._no_rows()
        df = (
            self.spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
        )
        return df.select(self._columns)

    def _no_rows(self) -> DataFrame:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._struct
        ]
        return self.spark.range(1).select(null_cols).limit(0)
