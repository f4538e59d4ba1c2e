"""Read raw text input line by line from a file or directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.lineage import new_scratch_path
from patronage.plans.ranking import number_rows_by_block, with_global_row_number

# Lines are split on LF only; a trailing CR is stripped as part of the line ending.
_RAW_LINE_EXPR = (
    r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line"
)


class UnpackedArchive(NamedTuple):
    """Paths to an unpacked archive's text files and to its ``position`` to ``line_no`` mapping table."""

    folder: str
    line_numbers: str


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line into a ``raw_line`` column, including blank lines."""
    return spark.read.text(path, lineSep="\n").selectExpr(_RAW_LINE_EXPR)


def read_numbered_lines(
    spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read lines with ``file_name`` and a 1-based ``line_no`` across files in name order, without a shuffle.

    A multi-part file is a partition directory ``file_name=<name>``. Numbering materializes the lines, so
    ``parse`` is applied to ``raw_line`` first and runs only once. It must preserve every row, and every
    column except ``raw_line``.
    """
    text_df = spark.read.text(path, lineSep="\n")
    file_name_expr = "_metadata.file_name"
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(
            path, lineSep="\n"
        )
        file_name_expr = "nvl(file_name, '')"
    file_split_expr = "struct(_metadata.file_path, _metadata.file_block_start) AS split"
    lines = text_df.selectExpr(
        f"{file_name_expr} AS file_name", file_split_expr, _RAW_LINE_EXPR
    )
    return number_rows_by_block(
        parse(lines), ["file_name", "split"], "line_no", 1
    ).drop("split")


def unpack_archive(archive: DataFrame, keep_order: bool = False) -> str:
    """Write an archive table (``line_no, raw_line``) back to text files and return their directory.

    Line contents are unchanged. ``keep_order`` requires a sort; use it for jobs with last-write-wins semantics.
    """
    path = new_scratch_path(archive.sparkSession, "delivery")
    lines = archive.orderBy("line_no") if keep_order else archive
    lines.select("raw_line").write.text(path, lineSep="\r\n")
    return path


def unpack_archive_with_file_names(archive: DataFrame) -> UnpackedArchive:
    """Unpack like :func:`unpack_archive`, preserving ``file_name`` and ``line_no`` for ingestion jobs that record them."""
    unpacked = UnpackedArchive(
        *(
            new_scratch_path(archive.sparkSession, label)
            for label in ("delivery", "line-numbers")
        )
    )
    sort_columns = ["file_name", "line_no"]
    lines = archive.orderBy(sort_columns).select("file_name", "raw_line")
    lines.write.partitionBy("file_name").text(unpacked.folder, lineSep="\r\n")
    with_global_row_number(
        archive.select(sort_columns), sort_columns, "position", 1
    ).drop("file_name").write.parquet(unpacked.line_numbers)
    return unpacked


def renumber_lines(lines: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Remap each positional ``line_no`` using the ``position, line_no`` lookup table ``line_numbers``."""
    return (
        lines.withColumnRenamed("line_no", "position")
        .join(line_numbers, "position")
        .select(lines.columns)
    )


def restore_archived_line_numbers(result: DataFrame, archive: DataFrame) -> DataFrame:
    """Map positions in the unpacked files back to the archive's original line numbers, which may have gaps."""
    if archive.selectExpr("min(line_no) = 1 AND max(line_no) = count(*)").first()[0]:
        return result
    return renumber_lines(
        result,
        with_global_row_number(
            archive.select("line_no"), ["line_no"], "position", start=1
        ),
    )
