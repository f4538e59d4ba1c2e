"""Helpers for reading corpus tables, handling null or duplicate ids, and joining by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.lineage import materialize_measured

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Broadcasting this many rows with two numeric columns takes about 64 MB.
MAX_BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations`` (Parquet file or directory)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality and not labelled as toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, comparing columns in order.

    Maps are not orderable, so they are compared as strings. Key uniqueness is checked first, so full
    rows are shuffled only if there are duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.expr("count(*) AS n_rows")).where("n_rows > 1").isEmpty():
        return df
    sort_key = F.struct(
        *(
            F.col(name).cast("string") if "map<" in dtype else name
            for name, dtype in df.dtypes
        )
    )
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*df.columns), sort_key).alias("row"))
        .select("row.*")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a table of one or two numeric columns and broadcast it if small, to avoid shuffling the texts."""
    materialized, n_rows = materialize_measured(df)
    return F.broadcast(materialized) if n_rows <= MAX_BROADCAST_ROWS else materialized
