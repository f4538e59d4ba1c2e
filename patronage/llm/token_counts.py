"""Count SentencePiece tokens per document without materializing the documents' token ids.

Pieces never cross the start of a word, so a text's token count is the sum over its pre-tokens (words
with their leading spaces).

1. Reduce each block of documents to its distinct pre-tokens and their per-document frequencies.
2. Hash-partition the pre-tokens of all blocks, and encode each distinct one in the corpus once.
3. Join the piece counts back to the blocks' frequencies and sum them per document.

A block emits each pre-token once, however many documents use it, so frequent words cause no skew.
If the corpus needs more buckets than a block can fill, the bucket key is salted: blocks are hashed
into sections of up to 25 GB, each with its own buckets, and a pre-token is encoded once per section
that contains it.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patronage.llm.batches import (
    to_byte_buffer,
    map_batches,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
    slice_text_batches,
    total_text_bytes,
)
from patronage.llm.chunks import SPLIT_AT_SPACES, split_chunks
from patronage.llm.packs import (
    choose_bucket_count,
    hash_to_bucket,
    group_by_bucket,
    pack,
    choose_section_count,
    unpack,
)
from patronage.llm.words import hash_spans
from patronage.plans.groups import get_column_type
from patronage.plans.lineage import materialize
from patronage.session import get_shuffle_partitions

# Pre-tokens in a pack are delimited by a byte that never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# A block's frequencies form a sparse document-by-pre-token matrix; ``gap`` is the delta-encoded flat index.
_FREQUENCY_DTYPE = np.dtype([("gap", "<i8"), ("count", "<i4")])
_PIECE_COUNT_DTYPE = np.dtype("<i4")
_PACK_LIST_TYPE = pa.list_(pa.struct({"bucket": pa.int32(), "pack": pa.binary()}))


def count_tokens(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens``: the UTF-8 size and SentencePiece token count of each ``text``.

    BOS and EOS tokens are not counted, and special token strings are treated as ordinary text. The model
    must not normalise text and must split pieces at spaces; other models are rejected.

    A null or empty text has zero bytes and zero tokens, and texts are never truncated. Each input row
    produces one output row, even if its id is null or duplicated, and empty input returns no rows. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    model = _read_model(model_path)
    id_type = get_column_type(documents, "doc_id")
    # Prepend a space, as the model does, so the first word is encoded like any other.
    texts = documents.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "concat(' ', make_valid_utf8(nullif(text, ''))) AS text",
    )
    schema = f"""doc_ids array<{id_type}>, n_bytes array<bigint>, frequencies binary,
                 pre_tokens array<struct<bucket: int, pack: binary>>"""
    total_buckets = choose_bucket_count(spark, total_text_bytes(documents))
    n_sections = choose_section_count(total_buckets)
    block_frequencies = map_batches(
        texts, partial(_count_pretokens, math.ceil(total_buckets / n_sections)), schema
    )
    blocks = materialize(
        block_frequencies.withColumn("block", F.monotonically_increasing_id())
    )

    salted_bucket_expr = (
        f"int(bucket * {n_sections} + pmod(xxhash64(block), {n_sections})) AS bucket"
    )
    packs = blocks.selectExpr("block", "inline(pre_tokens)").selectExpr(
        "block", salted_bucket_expr, "pack"
    )
    partitioned = packs.repartition(get_shuffle_partitions(spark), "bucket")
    piece_counts = partitioned.sortWithinPartitions("bucket").mapInArrow(
        partial(_count_pieces, model), partitioned.schema
    )
    counts_by_block = piece_counts.groupBy("block").agg(
        F.expr("sort_array(collect_list(struct(bucket, pack))).pack AS pieces")
    )
    joined = blocks.drop("pre_tokens").join(
        materialize(counts_by_block), "block", "left"
    )
    return joined.mapInArrow(
        _sum_pieces, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint"
    )


def _read_model(path: str | Path) -> bytes:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if processor.normalize(" ﬁ  Ａ\n") != "▁▁ﬁ▁▁Ａ\n" or any(
        "▁" in piece.lstrip("▁") for piece in pieces
    ):
        raise ValueError(
            f"{path} normalises text or has pieces of several words, so words cannot be counted apart."
        )
    return model


def _count_pretokens(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block. Pre-tokens are indexed in bucket order to match the piece counts joined back later."""
    for batch in slice_text_batches(batches):
        chunks = split_chunks(batch["text"], SPLIT_AT_SPACES)
        data, offsets = to_byte_buffer(chunks.distinct)
        pre_tokens = chunks.distinct.to_numpy(zero_copy_only=False)
        column_indices = np.empty(len(pre_tokens), np.int64)
        next_column = 0
        packs = []
        for bucket, indices in group_by_bucket(
            hash_to_bucket(hash_spans(data, offsets[:-1], offsets[1:]), n_buckets)
        ):
            column_indices[indices] = next_column + np.arange(len(indices))
            next_column += len(indices)
            packs.append(
                (bucket, zstandard.compress(_SEPARATOR.join(pre_tokens[indices]), 1))
            )

        flat_indices = np.sort(
            offsets_to_segment_ids(chunks.first) * len(pre_tokens)
            + column_indices[chunks.codes]
        )
        run_starts = np.flatnonzero(run_start_mask(flat_indices))
        frequencies = np.empty(len(run_starts), _FREQUENCY_DTYPE)
        frequencies["gap"], frequencies["count"] = np.diff(
            flat_indices[run_starts], prepend=0
        ), np.diff(run_starts, append=len(flat_indices))
        doc_ids, n_bytes = (
            pa.ListArray.from_arrays([0, len(batch)], batch[name])
            for name in ("doc_id", "n_bytes")
        )
        row = [
            doc_ids,
            n_bytes,
            pa.array([pack(frequencies)]),
            pa.array([packs], _PACK_LIST_TYPE),
        ]
        yield pa.record_batch(row, ["doc_ids", "n_bytes", "frequencies", "pre_tokens"])


def _count_pieces(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each pack of pre-tokens with a pack of their piece counts, caching one bucket's counts at a time."""
    encode = SentencePieceProcessor(model_proto=model).encode
    # Encode each pre-token after a dummy word so the model does not add a leading space to it.
    n_prefix_pieces = len(encode("a"))
    counts = {}
    current_bucket = None
    for batch in batches:
        count_packs = []
        for row in batch.to_pylist():
            if row["bucket"] != current_bucket:
                counts, current_bucket = {}, row["bucket"]
            pre_tokens = zstandard.decompress(row["pack"]).split(_SEPARATOR)
            for pre_token in set(pre_tokens).difference(counts):
                counts[pre_token] = (
                    len(encode(f"a{pre_token.decode()}")) - n_prefix_pieces
                )
            count_packs.append(
                pack(
                    np.fromiter(
                        map(counts.__getitem__, pre_tokens),
                        _PIECE_COUNT_DTYPE,
                        len(pre_tokens),
                    )
                )
            )
        yield batch.drop_columns("pack").append_column(
            "pack", pa.array(count_packs, pa.binary())
        )


def _sum_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, n_bytes, frequency_pack, count_packs in zip(
            *batch.drop_columns("block").columns
        ):
            n_tokens = np.zeros(len(doc_ids), np.int64)
            if count_packs.is_valid:
                piece_counts = np.concatenate(
                    [
                        unpack(count_pack, _PIECE_COUNT_DTYPE)
                        for count_pack in count_packs.as_py()
                    ],
                    dtype=np.int64,
                )
                frequencies = unpack(frequency_pack.as_py(), _FREQUENCY_DTYPE)
                row_indices, column_indices = np.divmod(
                    frequencies["gap"].cumsum(), len(piece_counts)
                )
                row_offsets = np.searchsorted(row_indices, np.arange(len(doc_ids) + 1))
                n_tokens = segment_sums(
                    frequencies["count"] * piece_counts[column_indices], row_offsets
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "n_bytes": n_bytes.values,
                    "n_tokens": n_tokens,
                }
            )
