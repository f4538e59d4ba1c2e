"""Parse positional ``user,business[,stars]`` CSV without quoting or trimming; extra fields are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.lines import read_lines, read_numbered_lines

# Field names and types, in CSV column order.
VISIT_FIELDS = {"user_id": "string", "business_id": "string"}
RATING_FIELDS = {**VISIT_FIELDS, "stars": "double"}

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_csv_lines(lines: DataFrame, rated: bool = False) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a ``status`` column.

    ``status`` is the first match among ``header`` (at any position in a file), ``missing_id``,
    ``bad_stars`` (only if ``rated``; the ids are still populated) and ``loaded``.
    """
    fields = RATING_FIELDS if rated else VISIT_FIELDS
    split_lines = lines.selectExpr(
        "*", f"explode(array(split(raw_line, ',', {len(fields) + 1}))) AS _parts"
    )
    parsed = split_lines.selectExpr(
        *lines.columns,
        *(f"get(_parts, {i}) AS {name}" for i, name in enumerate(fields)),
    )
    status = F.when(F.expr("user_id = 'user_id'"), "header").when(
        F.expr("user_id = '' OR nvl(business_id, '') = ''"), "missing_id"
    )
    if rated:
        stars = F.col("stars")
        parsed = parsed.withColumn(
            "stars",
            F.when(stars.rlike(_DECIMAL_PATTERN), stars.try_cast(fields["stars"])),
        )
        status = status.when(stars.isNull(), "bad_stars")
    return parsed.withColumn("status", status.otherwise("loaded"))


def read_interactions_csv(
    spark: SparkSession, path: str, rated: bool = False
) -> DataFrame:
    """``user_id, business_id`` (and ``stars`` if ``rated``) of every good line, repeats included."""
    parsed = parse_csv_lines(read_lines(spark, path), rated)
    return parsed.where("status = 'loaded'").drop("raw_line", "status")


def read_numbered_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, user_id, business_id, stars`` of every line with both ids; unreadable stars are null."""
    parsed = read_numbered_lines(
        spark, path, lambda lines: parse_csv_lines(lines, rated=True).drop("raw_line")
    )
    return parsed.where("status IN ('loaded', 'bad_stars')").select(
        "line_no", *RATING_FIELDS
    )
