"""Truncate lineage by writing Parquet tables to the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning and gives the optimiser accurate
size statistics, which keeps the query plans of iterative jobs small and efficient.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from patronage.session import get_file_system

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dir_name = ContextVar("scratch_name", default=f"patronage-{uuid.uuid4().hex}")

# The path this process wrote for each DataFrame. :func:`release` may delete only these paths.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Each session's original shuffle cleanup setting, repeated once per active write as a reference count.
_active_writes: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_conf_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="patronage-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_scratch_dir_name.get()}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the ``with`` block and delete it, along with its tables, on exit.

    DataFrames built inside the block cannot be read after it exits. Tables written outside any scope are kept.
    """
    dir_name = f"patronage-{uuid.uuid4().hex}"
    fs, scratch_dir = get_file_system(spark, f"{get_checkpoint_dir(spark)}/{dir_name}")
    fs.mkdirs(scratch_dir)
    token = _scratch_dir_name.set(dir_name)
    try:
        yield
    finally:
        _scratch_dir_name.reset(token)
        fs.delete(scratch_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame that scans the written files.

    Its shuffle files are cleaned up immediately rather than at the next JVM garbage collection.
    """
    return _store(df, new_scratch_path(df.sparkSession, "table"))


def materialize_measured(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of one SQL aggregate over its rows.

    An ``Observation`` would save a small job, but it blocks on a listener event that a busy cluster may drop.
    """
    materialized = materialize(df)
    return materialized, materialized.selectExpr(agg_expr).first()[0]


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete the intermediate tables it wrote."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _store(build(), path)


def materialize_bucketed(
    df: DataFrame, n_buckets: int, key: str, order: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` as a bucketed table so that later joins and aggregations on ``key`` do not shuffle it.

    Spark reads the bucket spec from a catalog entry, which is dropped once the scan is resolved.
    """
    spark = df.sparkSession
    table_name = f"patronage_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "buckets")
    with _freeing_shuffle_files(spark):
        df.write.bucketBy(n_buckets, key).sortBy(*order).saveAsTable(
            table_name, "parquet", path=path
        )
    try:
        materialized = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    _materialized_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards.

    Only the exact DataFrame objects returned by this module are tracked; any others are ignored.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, table_dir = get_file_system(df.sparkSession, path)
            fs.delete(table_dir, True)


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name; with ``pad``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def _store(df: DataFrame, path: str) -> DataFrame:
    with _freeing_shuffle_files(df.sparkSession):
        df.write.parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


@contextmanager
def _freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the original setting after the session's last concurrent write."""
    with _conf_lock:
        saved_values = _active_writes.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _conf_lock:
            original_value = saved_values.pop()
            if not saved_values:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
