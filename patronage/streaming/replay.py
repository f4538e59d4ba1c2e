"""Read Parquet data as a stream, for continuous ingestion and backfills."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.plans.lineage import new_scratch_path


def read_stream(
    spark: SparkSession, source_dir: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``source_dir``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def replay_as_stream(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay all rows of ``df``, unchanged, as a stream of roughly ``n_batches`` micro-batches."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        staging_dir
    )
    n_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return read_stream(spark, staging_dir, df.schema, max(n_files // n_batches, 1))
