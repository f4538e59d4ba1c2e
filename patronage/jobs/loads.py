"""Load and merge batches of text files into stored tables. Every job is safe to rerun after a failure.

A file is identified by its name and a digest of its lines, regardless of location, and is stored only
once. Lines are numbered consecutively across a batch, unless ``line_numbers`` points to a table that
maps each ``position`` to its original ``line_no`` in an archive. Loads are also numbered, in the
``delivery`` column, so a later batch takes precedence over an earlier one.

A small batch reads little stored data: a load checks a ledger with one row per file, and a merge reads
only the buckets of the incoming keys.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.dictionary import (
    decode_ids,
    build_dictionary,
    build_new_entries,
    with_codes,
)
from patronage.operators.prepare import PAIR_KEY, current_ratings
from patronage.plans.lineage import materialize, union_all
from patronage.sources.csv_lines import parse_csv_lines
from patronage.sources.json_lines import REVIEW_SCHEMA, parse_json_lines
from patronage.sources.lines import read_numbered_lines, renumber_lines
from patronage.sources.store import AppendTable, KeyedTable
from patronage.sources.tables import SCHEMAS

ID_KINDS = ("user", "business")

_LOADED_FILTER = "status = 'loaded'"
_FILE_KEY_COLUMNS = ["file_name", "file_digest"]
_LINEAGE_SCHEMA = "file_name string, file_digest bigint, line_no bigint"
_RATING_SCHEMA = "user_id string, business_id string, stars double"


def review_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the review table, which records the source file and line of each row."""
    return AppendTable(
        spark, path, f"delivery bigint, {_LINEAGE_SCHEMA}, {REVIEW_SCHEMA}"
    )


def rating_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the rating table, which records the source file and line of each row."""
    return AppendTable(
        spark, path, f"delivery bigint, {_LINEAGE_SCHEMA}, {_RATING_SCHEMA}"
    )


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected raw lines, with the rejection reason in ``status``."""
    return AppendTable(
        spark, path, f"{_LINEAGE_SCHEMA}, status string, raw_line string"
    )


def listing_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of business listings."""
    return KeyedTable(
        spark, path, SCHEMAS["businesses"], ["business_id"], found_by=["business_id"]
    )


def current_rating_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one current rating per user-business pair."""
    return KeyedTable(spark, path, _RATING_SCHEMA, PAIR_KEY, found_by=["user_id"])


def dictionary_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that maps user and business ids to integer codes."""
    return AppendTable(spark, path, "kind string, id string, code bigint")


def load_review_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    line_numbers: str = "",
) -> None:
    """Load each JSON line exactly once, into either the review table or quarantine."""
    parse = partial(_parse_json, schema=REVIEW_SCHEMA)
    files, lines = _ingest_lines(
        spark, input_path, line_numbers, quarantine_path, parse
    )
    _append_new_files(
        review_table(spark, table_path), files, lines.where(_LOADED_FILTER)
    )


def load_rating_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    line_numbers: str = "",
) -> DataFrame:
    """Load each CSV line exactly once, into either the rating table or quarantine; return the skipped headers."""
    files, lines = _ingest_lines(
        spark,
        input_path,
        line_numbers,
        quarantine_path,
        partial(parse_csv_lines, rated=True),
    )
    _append_new_files(
        rating_table(spark, table_path), files, lines.where(_LOADED_FILTER)
    )
    return lines.where("status = 'header'").select("file_name", "line_no", "status")


def merge_listing_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    line_numbers: str = "",
) -> DataFrame:
    """Upsert the last valid JSON line for each business, replacing all of its stored listings.

    Returns ``business_id, outcome`` for every business in the batch, where ``outcome`` is ``replaced``
    or ``inserted``.
    """
    table = listing_table(spark, table_path)
    parse = partial(_parse_json, schema=table.schema, required="business_id")
    _, lines = _ingest_lines(spark, input_path, line_numbers, quarantine_path, parse)

    latest_listing = F.expr(
        f"max_by(struct({', '.join(table.columns)}), line_no) AS listing"
    )
    valid_lines = lines.where(_LOADED_FILTER)
    existing = (
        table.find(valid_lines, "business_id")
        .selectExpr("business_id", "'replaced' AS outcome")
        .distinct()
    )
    upserts = (
        valid_lines.groupBy("business_id")
        .agg(latest_listing)
        .join(existing, "business_id", "left")
    )
    upserts = materialize(
        upserts.selectExpr("listing.*", "nvl(outcome, 'inserted') AS outcome")
    )
    table.upsert(upserts)
    return upserts.select("business_id", "outcome")


def merge_rating_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    line_numbers: str = "",
) -> DataFrame:
    """Upsert the rating from the last valid CSV line for each user-business pair.

    Returns ``user_id, business_id, outcome`` for the pairs that changed, where ``outcome`` is
    ``updated`` or ``inserted``.
    """
    table = current_rating_table(spark, table_path)
    _, lines = _ingest_lines(
        spark,
        input_path,
        line_numbers,
        quarantine_path,
        partial(parse_csv_lines, rated=True),
    )
    valid_lines = lines.where(_LOADED_FILTER)
    changes = materialize(
        current_ratings(valid_lines)
        .join(
            table.find(valid_lines, "user_id").withColumnRenamed("stars", "stored"),
            PAIR_KEY,
            "left",
        )
        .where("NOT stars <=> stored")
        .selectExpr(
            *PAIR_KEY, "stars", "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
    table.upsert(changes)
    return changes.drop("stars")


def extend_dictionaries(df: DataFrame, table_path: str) -> DataFrame:
    """Assign and store codes for the new user and business ids in ``df``, and return the added entries."""
    table = dictionary_table(df.sparkSession, table_path)
    existing = table.read()
    new_entries = union_all(
        build_new_entries(
            existing.where(F.col("kind") == kind), df, f"{kind}_id"
        ).withColumn("kind", F.lit(kind))
        for kind in ID_KINDS
    )
    table.append(new_entries)
    return new_entries


def store_rating_matrix(ratings: DataFrame, path: str) -> None:
    """Write ``ratings`` with ids encoded as integers, along with the user and business dictionaries."""
    encoded = ratings
    for kind in ID_KINDS:
        build_dictionary(ratings, f"{kind}_id").write.parquet(f"{path}/{kind}_codes")
        dictionary = ratings.sparkSession.read.schema("id string, code bigint").parquet(
            f"{path}/{kind}_codes"
        )
        encoded = with_codes(encoded, dictionary, f"{kind}_id", f"{kind}_code").drop(
            f"{kind}_id"
        )
    encoded.write.parquet(f"{path}/entries")


def read_rating_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary-encoded ratings and decode their user and business ids."""
    decoded = spark.read.parquet(f"{path}/entries")
    for kind in ID_KINDS:
        decoded = decode_ids(
            decoded,
            spark.read.parquet(f"{path}/{kind}_codes"),
            f"{kind}_code",
            f"{kind}_id",
        )
    return decoded


def _ingest_lines(
    spark: SparkSession,
    input_path: str,
    line_numbers: str,
    quarantine_path: str,
    parse: Callable[..., DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Parse the input and quarantine rejected lines.

    Returns the files with their digests, and all lines with the fields and ``status`` added by ``parse``.
    """
    is_rejected = F.expr("status NOT IN ('loaded', 'header')")
    audit_columns = {
        "line_hash": F.crc32("raw_line").cast("decimal(10)"),
        "raw_line": F.when(is_rejected, F.col("raw_line")),
    }
    lines = read_numbered_lines(
        spark, input_path, lambda raw_lines: parse(raw_lines).withColumns(audit_columns)
    )
    # Weight each line hash by its position in the file to make the digest order-sensitive.
    digest = "xxhash64(count(*), sum(line_hash), sum(line_hash * line_no) - sum(line_hash) * min(line_no))"
    files = materialize(
        lines.groupBy("file_name").agg(F.expr(f"{digest} AS file_digest"))
    )
    lines = lines.join(files, "file_name")
    if line_numbers:
        lines = renumber_lines(lines, spark.read.parquet(line_numbers))
    _append_new_files(
        quarantine_table(spark, quarantine_path), files, lines.where(is_rejected)
    )
    return files, lines


def _parse_json(
    lines: DataFrame, schema: str, required: str | None = None
) -> DataFrame:
    status = F.when(~F.col("loaded"), "unreadable")
    if required:
        status = status.when(F.col(required).isNull(), "missing_id")
    return parse_json_lines(lines, schema).withColumn(
        "status", status.otherwise("loaded")
    )


def _append_new_files(table: AppendTable, files: DataFrame, rows: DataFrame) -> None:
    """Append the ``rows`` of any ``files`` not yet in the table's ledger, then record the files in the ledger.

    If a run fails between the two writes, the next run backfills the ledger from the batches it missed.
    Appends are atomic, so a file with any stored row is fully stored.
    """
    ledger = KeyedTable(
        table.spark,
        f"{table.path}/files",
        "file_name string, file_digest bigint, as_of bigint",
        _FILE_KEY_COLUMNS,
    )
    batch_id = table.version() + 1
    if batch_id:
        recorded = ledger.read()
        unrecorded = (
            table.read(after=recorded.selectExpr("nvl(max(as_of), -1)").first()[0])
            .select(_FILE_KEY_COLUMNS)
            .distinct()
        )
        already_loaded = files.join(
            recorded.select(_FILE_KEY_COLUMNS).union(unrecorded),
            _FILE_KEY_COLUMNS,
            "left_semi",
        )
        rows = rows.join(materialize(already_loaded), _FILE_KEY_COLUMNS, "left_anti")
        files = files.unionByName(unrecorded).distinct()
    batch_id_col = F.lit(batch_id).cast("bigint")
    table.append(rows.withColumn("delivery", batch_id_col))
    ledger.upsert(files.withColumn("as_of", batch_id_col))
