"""Turn raw documents into packed training sequences: filter, deduplicate, remove repeated passages and pack.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR PIECES [SEQUENCES]``. Each stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``documents``. Every stage reads texts without truncation, returns an empty DataFrame for
empty input and ignores extra columns.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.jaccard_join import jaccard_components
from patronage.llm.language import (
    fit_language_filters,
    identify_languages,
    calibrate_min_known_share,
)
from patronage.llm.packing import assemble_sequences
from patronage.llm.quality import fit_ratio_model, score_quality
from patronage.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from patronage.llm.substring_dedup import remove_repeats
from patronage.llm.tables import (
    DOCUMENT_COLUMNS,
    broadcast_if_small,
    deduplicate_by_key,
    read_corpus_table,
    read_trusted_ids,
)
from patronage.plans.lineage import materialize_and_clean_up, release, scratch_scope
from patronage.session import build_session

# One in this many distinct texts is held out from training to calibrate scores on unseen text in a known language.
NUM_LANGUAGE_FOLDS = 10


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match one or two of the corpus's labelled languages.

    The threshold is inclusive. Null texts and texts without letters are dropped. If no row has a
    ``lang``, no language is known and the result is empty. Rows with a null ``lang``, or a null or
    duplicate id, are scored like any other row.
    """
    is_holdout = F.expr(f"crc32(text) % {NUM_LANGUAGE_FOLDS} = 0")
    filters = fit_language_filters(docs.where(~is_holdout))
    threshold = calibrate_min_known_share(docs.where(is_holdout), filters)
    scored = identify_languages(docs, filters, keep=DOCUMENT_COLUMNS)
    return scored.where(
        (F.col("known_share") > 0) & (F.col("known_share") >= threshold)
    ).select(*DOCUMENT_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble those marked as good in ``labels``.

    Null and empty texts are dropped. Rows with a null or duplicate id are scored like any other row.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored = score_quality(docs, fit_ratio_model(docs, read_trusted_ids(spark, sf_dir)))
    return scored.where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts without words never count as duplicates. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    docs = deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS), "doc_id")
    duplicate_ids = (
        jaccard_components(docs).where("doc_id <> component_id").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that still occur more than once, dropping documents that lose all their words.

    Other texts, including nulls, are unchanged. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    cleaned = remove_repeats(docs, keep=DOCUMENT_COLUMNS).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return cleaned.withColumn(
        "n_chars", F.expr("IF(n_removed > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences that preserve the corpus's source mixture.

    Returns one row per piece, with its ids. Null texts are treated as empty. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(data_dir: str, pieces_path: str, sequences_path: str | None = None) -> None:
    """Write the output of :func:`run` and, optionally, the padded sequences as Parquet; delete intermediate tables."""
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        pieces = run(spark, data_dir)
        pieces.write.parquet(pieces_path)
        if sequences_path:
            assemble_sequences(pieces, SEQUENCE_TOKENS).write.parquet(sequences_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
