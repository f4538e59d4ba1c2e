"""Versioned Parquet tables with atomic commits for batch and streaming writes.

Each write goes to a new directory and is committed once Spark creates its ``_SUCCESS`` marker. A job
that fails partway therefore leaves the table unchanged, and files are never overwritten or deleted.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.plans.joins import semi_join
from patronage.session import get_file_system
from patronage.sources.buckets import (
    BucketFilter,
    compute_bucket_count,
    build_bucketed_writer,
    capacity,
    read_buckets,
    build_bucket_filter,
)

COMPACT_AFTER = 16


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str
    n_buckets: int = 1


class AppendTable:
    """A versioned table that appends each batch atomically.

    Large writes are bucketed by each ``found_by`` column. These columns must not change once the table exists.
    When they are set, rows are counted before writing, so the input should be cheap to evaluate twice.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, found_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.found_by = list(found_by)

    def version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return max((commit.version for commit in self._writes()), default=-1)

    def read(self, after: int = -1) -> DataFrame:
        """Return the current rows, optionally only those written ``after`` a given version.

        Later commits do not affect the returned DataFrame.
        """
        return self._rows(
            [commit for commit in self._writes() if commit.version > after]
        )

    def capacity(self) -> int:
        """Return the row capacity of the buckets of a table with ``found_by``, without opening any files."""
        return capacity(sum(commit.n_buckets for commit in self._writes()))

    def find(self, lookup_df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value occurs in ``lookup_df``, scanning only the matching buckets.

        ``column`` must be one of ``found_by``.
        """
        if column not in self.found_by:
            raise ValueError(f"The table has no buckets for {column}.")
        keys = lookup_df.select(
            F.col(column).cast(StructType.fromDDL(self.schema)[column].dataType)
        )
        commits = self._writes()
        bucket_filter = (
            build_bucket_filter(keys)
            if any(commit.n_buckets > 1 for commit in commits)
            else None
        )
        return semi_join(self._rows(commits, bucket_filter), keys, column).select(
            self.columns
        )

    def append(self, df: DataFrame, n_rows: int | None = None) -> None:
        """Append ``df`` as a new version. Pass ``n_rows`` to avoid counting the rows again."""
        self._write(df.select(self.columns), n_rows=n_rows)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df`` as a new version."""
        self._write(df.select(self.columns), is_snapshot=True)

    def compact(self, max_commits: int = 1) -> None:
        """Compact the table into one snapshot if it has more than ``max_commits`` active commits."""
        if len(self._writes()) > max_commits:
            self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """Return the directories older than the latest snapshot, which can be deleted once no reader uses them."""
        snapshot_and_older = dropwhile(
            lambda commit: not commit.is_snapshot, self._newest_first()
        )
        return [commit.path for commit in snapshot_and_older][1:]

    def _write(
        self, df: DataFrame, is_snapshot: bool = False, n_rows: int | None = None
    ) -> None:
        version = self.version() + 1
        commit_dir = f"{version:012d}-{'snapshot' if is_snapshot else 'batch'}-{uuid.uuid4().hex}"
        df = df.withColumn("_version", F.lit(version).cast("bigint"))
        writer = df.write
        if (
            self.found_by
            and (
                n_buckets := compute_bucket_count(
                    df.count() if n_rows is None else n_rows
                )
            )
            > 1
        ):
            writer = build_bucketed_writer(df, self.found_by, n_buckets)
            commit_dir = f"{commit_dir}-{n_buckets}"
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{commit_dir}")

    def _writes(self) -> list[_Commit]:
        """Return the active commits (the latest snapshot and everything after it), oldest first."""
        active_commits = []
        for commit in self._newest_first():
            active_commits.append(commit)
            if commit.is_snapshot:
                break
        return active_commits[::-1]

    def _newest_first(self) -> Iterator[_Commit]:
        fs, marker_glob = get_file_system(self.spark, f"{self.path}/*-*-*/_SUCCESS")
        for marker in reversed(fs.globStatus(marker_glob) or []):
            commit_dir = marker.getPath().getParent()
            version, commit_type, _, *n_buckets = commit_dir.getName().split("-")
            yield _Commit(
                int(version),
                commit_type == "snapshot",
                commit_dir.toString(),
                *map(int, n_buckets),
            )

    def _rows(
        self, commits: Sequence[_Commit], bucket_filter: BucketFilter | None = None
    ) -> DataFrame:
        return self._scan(commits, bucket_filter).select(self.columns)

    def _scan(
        self, commits: Sequence[_Commit], bucket_filter: BucketFilter | None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        )
        df = reader.parquet(
            *(commit.path for commit in commits if commit.n_buckets == 1)
        )
        for n_buckets in {commit.n_buckets for commit in commits} - {1}:
            commit_dirs = [
                commit.path for commit in commits if commit.n_buckets == n_buckets
            ]
            df = df.union(
                read_buckets(
                    reader,
                    commit_dirs,
                    n_buckets,
                    bucket_filter or BucketFilter(self.found_by[0]),
                )
            )
        return df


class KeyedTable(AppendTable):
    """A merge-on-read table in which each write replaces all earlier rows with matching keys.

    Only changed rows are written. Beyond ``COMPACT_AFTER`` commits, the table is compacted into a snapshot
    to keep reads cheap. Rows with a null key are never replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        found_by: Sequence[str] = (),
    ):
        if not set(found_by) <= set(key):
            raise ValueError(
                "Only key columns keep all versions of a row in one bucket."
            )
        super().__init__(spark, path, schema, found_by)
        self.key = list(key)

    def _rows(
        self, commits: Sequence[_Commit], bucket_filter: BucketFilter | None = None
    ) -> DataFrame:
        df = self._scan(commits, bucket_filter).alias("stored")
        if len(commits) > 1:
            latest_versions = (
                self._scan(commits[1:], bucket_filter)
                .groupBy(self.key)
                .agg(F.expr("max(_version) AS _latest"))
            )
            is_superseded = " AND ".join(
                [
                    *(f"stored.{name} = later.{name}" for name in self.key),
                    "_version < _latest",
                ]
            )
            df = df.join(
                latest_versions.hint("rebalance").alias("later"),
                F.expr(is_superseded),
                "left_anti",
            )
        return df.where("_deleted IS NOT TRUE").select(self.columns)

    def upsert(self, df: DataFrame, delete_if: str = "false") -> None:
        """Upsert ``df`` atomically. Rows matching ``delete_if`` are written as tombstones that delete their key."""
        self._write(df.selectExpr(*self.columns, f"{delete_if} AS _deleted"))
        self.compact(COMPACT_AFTER)
