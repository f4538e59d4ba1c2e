"""Edge-case texts and helpers for testing the corpus operators. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df

TABLES = ("documents", "embeddings", "pages", "labels", "conversations")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"


def random_words(n_words: int, seed: int = 0) -> list[str]:
    """Generate random words that are unlikely to contain a repeated 5-gram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(n_words)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "a ",
    " a",
    "a  b   c\n\nd \n e\r\n",
    "12 345 !!! ...",
    "it's we'll I'M don't 'd ''s a.'s b,. c).",
    "Ünï çödé İstanbul ΟΔΟΣ straße e\u0301 \u0301x ﬁ Ａ",
    "no\u00a0break\u00a0 wide\u3000 \u2003thin\u2028 line\x85 next\x1c sep \u200b",
    "▁ a▁ b ▁▁c",
    " ".join(f"a{chr(code)}B" for code in range(0x180)),
    "漢字と かな 😀😀 𝒜𝒷 a\u0558b\ua7ce1",
    "nul\x00byte \x00 \ufeffmark",
    "<|endoftext|> a<|endoftext|>b  <|endoftext|>\n<|startoftext|> <|ENDOFTEXT|> <s>x</s> <unk>",
    "a" * 20_001,
    "ab" * 3_000 + " " * 300 + "-" * 700,
    "again " * 90,
    "again " * 90,
    " ".join(random_words(30_000, seed=1)),
]


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, TEXTS_SCHEMA, enumerate(texts)).repartition(3, "doc_id")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns(
        {name: F.create_map(F.lit("stray"), F.lit(1)) for name in names}
    )


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_corpus_sql(sql, data_dir)
    assert result.columns == list(expected.columns)
    assert_rows_equal(result, expected.fetchall())


def run_corpus_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    for name in TABLES:
        duckdb.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return duckdb.sql(sql)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {vertex: vertex for vertex in ids}

    def find_root(vertex: int) -> int:
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {vertex: find_root(vertex) for vertex in parent}
