"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager, nullcontext, suppress
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.plans import lineage
from patronage.plans.lineage import new_scratch_path
from patronage.sources.store import AppendTable
from patronage.sources.tables import SCHEMAS

VISITS_SCHEMA = "user_id string, business_id string"
RATINGS_SCHEMA = f"{VISITS_SCHEMA}, stars double"
MEMBERS_SCHEMA = "set_id string, element string"
EDGES_SCHEMA = "src string, dst string"


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scratch_folder(spark: SparkSession) -> Path:
    """Return the directory of the current scratch scope."""
    return Path(new_scratch_path(spark, "any")).parent


def list_materialized_tables(spark: SparkSession) -> list[Path]:
    """List the intermediate tables that exist in the current scratch scope."""
    return list(get_scratch_folder(spark).iterdir())


def measure_shuffle_mb(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[DataFrame, float]:
    """Materialize the result of ``build_df`` and return it with the total size of the shuffle files written, in MB."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    original_store = lineage._store

    def store_and_measure(*args) -> DataFrame:
        stored_df = original_store(*args)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return stored_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lineage, "_freeing_shuffle_files", nullcontext)
        patch.setattr(lineage, "_store", store_and_measure)
        result_df = lineage.materialize(build_df())
    assert file_sizes
    return result_df, sum(file_sizes.values()) / 1e6


@contextmanager
def recording_reads():
    """Yield a list that records the ``columns`` and input ``files`` of each DataFrame that is materialized or counted."""
    reads = []

    def spy_on(action):
        def wrapper(df, *args):
            reads.append(
                SimpleNamespace(columns=df.columns, files=set(df.inputFiles()))
            )
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lineage, "_store", spy_on(lineage._store))
        patch.setattr(ClassicDataFrame, "count", spy_on(ClassicDataFrame.count))
        yield reads


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == list(expected.columns)
    assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def write_files(folder: Path, *files: Iterable[str]) -> str:
    """Add one text file to ``folder`` per iterable of lines, named so that the files sort in write order."""
    folder.mkdir(exist_ok=True)
    for lines in files:
        name = f"delivery-{len(list(folder.iterdir())):03d}.txt"
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_report(folder: str | Path) -> str:
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(folder).glob("part-*"))
    )


@contextmanager
def stopping_at_write(folder: str):
    """Inject a failure on the first write to a table whose path ends with ``folder``, and expect the job to raise it."""
    original_write = AppendTable._write

    def failing_write(table, *args, **kwargs):
        if table.path.endswith(folder):
            raise InterruptedError
        original_write(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "_write", failing_write)
        yield


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily overwrite test-owned ``files`` with zeros so that any job that opens one fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, tuple) and isinstance(theirs, tuple):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
