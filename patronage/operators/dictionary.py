"""Dictionary-encode string ids as dense integer codes. A dictionary is a table with columns ``id, code``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.prepare import distinct_keys
from patronage.plans.lineage import materialize
from patronage.plans.ranking import with_global_row_number


def build_dictionary(df: DataFrame, column: str, first_code: int = 0) -> DataFrame:
    """Build a dictionary that numbers the distinct non-null ids in ``column`` in ascending order."""
    return with_global_row_number(
        distinct_keys(df, column).toDF("id"), ["id"], "code", first_code
    )


def build_unordered_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Build a materialized dictionary of the non-null ids in ``column`` without sorting. Codes may have gaps."""
    return materialize(
        distinct_keys(df, column)
        .toDF("id")
        .withColumn("code", F.monotonically_increasing_id())
    )


def encode_with_surrogate_keys(
    df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Replace the non-null ids in ``column`` with surrogate keys and return the encoded rows and the dictionary.

    Integer keys reduce shuffle size. They are not dense and do not preserve the order of the ids.
    """
    dictionary = build_unordered_dictionary(df, column)
    return (
        with_codes(df, dictionary, column, "_code")
        .withColumn(column, F.col("_code"))
        .select(df.columns),
        dictionary,
    )


def build_new_entries(dictionary: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Build entries for the ids missing from ``dictionary``, with codes starting after its current maximum."""
    new_ids = distinct_keys(df, column).toDF("id").join(dictionary, "id", "left_anti")
    next_code = dictionary.selectExpr("nvl(max(code) + 1, 0)").first()[0]
    return build_dictionary(new_ids, "id", next_code)


def extend_dictionary(dictionary: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Append the new ids in ``column`` to ``dictionary`` without changing existing codes."""
    return dictionary.unionByName(build_new_entries(dictionary, df, column))


def with_codes(
    df: DataFrame, dictionary: DataFrame, id_column: str, code_column: str
) -> DataFrame:
    """Add the code for each row's id, dropping rows whose id is not in the dictionary."""
    return df.join(
        dictionary.selectExpr(f"id AS {id_column}", f"code AS {code_column}"), id_column
    )


def decode_ids(
    df: DataFrame, dictionary: DataFrame, code_column: str, id_column: str
) -> DataFrame:
    """Add the original id for each row's code."""
    return df.join(
        dictionary.selectExpr(f"id AS {id_column}", f"code AS {code_column}"),
        code_column,
    )
