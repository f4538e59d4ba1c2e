"""Parse JSON Lines strictly: each line must be one object whose fields match the schema's types.

Spark's JSON reader is too permissive for ingestion: it coerces ``5`` to the string "5", ignores
text after the object, unwraps arrays and silently drops blank lines. Instead, each line is wrapped in
an array that ends with a checksum, and fields are parsed as variants so their types can be validated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.lines import read_lines

REVIEW_SCHEMA = (
    "user_id string, business_id string, stars double, useful bigint, text string"
)

# The variant types that each declared type accepts; VOID is a JSON null.
_ACCEPTED_TYPES = {
    "string": "VOID|STRING",
    "bigint": "VOID|BIGINT",
    "double": "VOID|BIGINT|DECIMAL|DOUBLE",
    "boolean": "VOID|BOOLEAN",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse ``raw_line`` into the fields of ``schema`` and add a ``loaded`` flag.

    Missing fields are null and undeclared fields are ignored. For a blank, malformed, non-object or
    wrongly typed line, ``loaded`` is false and every field is null.
    """
    field_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if unsupported := set(field_types.values()) - set(_ACCEPTED_TYPES):
        raise ValueError(
            f"Cannot check JSON fields of type {sorted(unsupported)}; use {sorted(_ACCEPTED_TYPES)}."
        )

    variant_ddl = ", ".join(f"`{name}` variant" for name in [*field_types, "_checksum"])
    wrapped_line = F.expr(
        """concat('{"objects":[', raw_line, ',{"_checksum":', xxhash64(raw_line), '}]}')"""
    )
    document = F.from_json(
        wrapped_line,
        f"objects array<struct<{variant_ddl}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    # Wrap the parse in explode() so it runs once per line, however many filters and columns use the result.
    parsed = lines.select("*", F.explode(F.array(document)).alias("_json"))

    record_expr = "get(_json.objects, 0)"
    checks = [
        "_json.broken IS NULL",
        "try_cast(get(_json.objects, 1)._checksum AS bigint) <=> xxhash64(raw_line)",
        f"{record_expr} IS NOT NULL",
        *(
            f"nvl(schema_of_variant({record_expr}.`{name}`), 'VOID') RLIKE '^({_ACCEPTED_TYPES[dtype]})'"
            for name, dtype in field_types.items()
        ),
    ]
    field_exprs = (
        f"if(loaded, try_cast({record_expr}.`{name}` AS {dtype}), NULL) AS `{name}`"
        for name, dtype in field_types.items()
    )
    return parsed.withColumn("loaded", F.expr(" AND ".join(checks))).selectExpr(
        *lines.columns, "loaded", *field_exprs
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read every line under ``path`` into a ``loaded`` flag and the fields of ``schema``."""
    return parse_json_lines(read_lines(spark, path), schema).drop("raw_line")
