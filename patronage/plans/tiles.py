"""Compare sets pairwise without shuffling a row per pair or per element of a pair.

Sets are hash-partitioned into *blocks* of bounded size. Each pair of blocks is a *tile*, processed by one
task that receives every element shared between their sets. Elements are dictionary-encoded, serialized into
compressed *packs* and routed only to tiles whose other block also contains them. An entry is therefore
replicated at most once per block and, regardless of the block count, at most once per set containing its element.

A set may span several rows, but must fit in a single task's memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.sparse import Lists, encode_pair_keys
from patronage.plans.groups import Columns
from patronage.plans.lineage import materialize, release, union_all

# Target number of entries per block, and approximate maximum per packed row.
BLOCK_ENTRIES = 1_500_000
ROW_ENTRIES = 20_000

# A pack contains two compressed tables: a subset of a block's ``sets``, and their ``entries`` sorted by element.
_PACK_SCHEMA = "block int, sets binary, entries binary"


class BlockRequests(NamedTuple):
    """The elements requested by a block's sets, sorted by set, along with their original ids."""

    owner: np.ndarray
    member: np.ndarray
    ids: pa.Array


class Block(NamedTuple):
    """The sets of one block within a tile. Both blocks share one element index, ordered by ascending frequency.

    ``held`` may omit elements that are absent from the other block, but ``size`` is the full set size.
    ``values`` maps each value column name to a numeric array aligned with the entries of ``held``.
    """

    number: int
    ids: pa.Array
    size: np.ndarray
    in_focus: np.ndarray
    held: Lists
    values: dict[str, np.ndarray]
    asked: BlockRequests | None


def map_tiles(
    members: DataFrame,
    step: Callable[[Block, Block], Iterable[Columns]],
    schema: StructType,
    requests: DataFrame | None = None,
    focus: DataFrame | None = None,
    min_shared: int = 1,
    row_entries: int | None = None,
    min_fraction: float = 0.0,
) -> DataFrame:
    """Apply ``step`` to every ordered pair of blocks, including self-pairs, and return its ``schema`` columns.

    ``members`` has distinct ``set_id, element`` rows, and any other columns must be numeric. ``requests`` also
    has ``set_id, element`` rows. Both are scanned three times. ``focus`` is a single-column table of the ids to
    flag as ``in_focus``; by default all are flagged. A set may be pruned from a tile whose other block contains
    fewer than ``min_shared`` of its elements, or less than ``min_fraction`` of them. A set with more than
    ``row_entries`` entries is split across several rows.
    """
    value_cols = [name for name in members.columns if name not in ("set_id", "element")]
    packs, n_blocks = _pack_blocks(
        members, requests, focus, max(min_shared, 1), row_entries or ROW_ENTRIES
    )
    routed_packs = packs.mapInArrow(
        partial(_route_packs_to_tiles, n_blocks, min_shared, min_fraction),
        f"tile int, {_PACK_SCHEMA}",
    )

    output_schema = schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _build_block_pairs(
            [pack for batch in batches for pack in batch.to_pylist()], value_cols
        ):
            for columns in step(left, right):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return routed_packs.repartitionById(
        n_blocks * (n_blocks + 1) // 2, F.col("tile")
    ).mapInArrow(process_tile, output_schema)


def _pack_blocks(
    members: DataFrame,
    requests: DataFrame | None,
    focus: DataFrame | None,
    min_size: int,
    row_entries: int,
) -> tuple[DataFrame, int]:
    """Partition the sets into blocks and return the materialized packs and the block count."""
    rows = members
    if requests is not None:
        rows = union_all(
            [members, requests.selectExpr("set_id", "element", "element AS asked_id")],
            pad=True,
        )
    rows = rows.where("set_id IS NOT NULL AND element IS NOT NULL")
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(rows.count() / BLOCK_ENTRIES, math.sqrt(2 * n_cores)))
    block = F.expr(f"int(pmod(xxhash64(set_id), {n_blocks}))")

    # ``routes`` is a bitmap of the blocks containing an element. Without requests, an element that occurs in
    # only one set is not routed and only counts towards that set's size.
    words = (
        f"bit_or(if(block div 64 = {i}, shiftleft(1L, block % 64), 0))"
        for i in range(math.ceil(n_blocks / 64))
    )
    routes = ", ".join(
        f"if(count(*) = 1 AND {requests is None}, 0, {word})" for word in words
    )
    elements = (
        rows.withColumn("block", block)
        .groupBy("element")
        .agg(F.expr(f"array({routes}) AS routes"))
    )
    elements = materialize(elements.withColumn("code", F.monotonically_increasing_id()))
    entries = rows.join(elements, "element").drop("element")
    if focus is not None:
        entries = union_all(
            [entries, focus.toDF("set_id").dropna().distinct()], pad=True
        )
    partitioned = entries.withColumn("block", block).repartitionById(
        n_blocks, F.col("block")
    )
    packs = materialize(
        partitioned.mapInArrow(
            partial(_pack_block, focus is None, min_size, row_entries), _PACK_SCHEMA
        )
    )
    release(elements)
    return packs, n_blocks


def _pack_block(
    all_in_focus: bool,
    min_size: int,
    row_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index one block's sets and split their entries into packs. A null ``code`` flags a set as ``in_focus``."""
    batches = list(filter(len, batches))
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    set_idx = _factorize_ids(rows["set_id"].combine_chunks())
    _, first_rows = np.unique(set_idx, return_index=True)
    is_entry = rows["code"].is_valid().to_numpy()
    set_sizes = np.bincount(
        set_idx[is_entry & _is_membership(rows)], minlength=len(first_rows)
    )
    in_focus = np.full(len(first_rows), all_in_focus)
    in_focus[set_idx[~is_entry]] = True
    sets = pa.table(
        {
            "set_id": rows["set_id"].take(first_rows),
            "size": set_sizes,
            "in_focus": in_focus,
        }
    )

    order = np.argsort(set_idx, kind="stable")
    order = order[(is_entry & (set_sizes[set_idx] >= min_size))[order]]
    entries = rows.drop_columns(["block", "set_id"]).append_column(
        "owner", pa.array(set_idx)
    )
    for start in range(0, len(order), row_entries):
        pack = _serialize_pack(
            sets, entries.take(order[start : start + row_entries]).sort_by("code")
        )
        yield pa.record_batch({"block": pa.array([rows["block"][0]]), **pack})


def _factorize_ids(ids: pa.Array) -> np.ndarray:
    """Encode ids, which may be structs, as dense 0-based integer codes."""
    if pa.types.is_struct(ids.type):
        codes, *remaining_fields = map(_factorize_ids, ids.flatten())
        for field_codes in remaining_fields:
            codes = _factorize_ids(pa.array(encode_pair_keys(codes, field_codes)))
        return codes
    return ids.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _is_membership(entries: pa.Table) -> np.ndarray:
    """Return a boolean mask of the entries that are memberships rather than requests."""
    if "asked_id" in entries.column_names:
        return entries["asked_id"].is_null().to_numpy()
    return np.ones(len(entries), bool)


def _serialize_pack(sets: pa.Table, entries: pa.Table) -> dict[str, list[bytes]]:
    """Serialize ``entries``, already sorted by ``code``, with the ``sets`` they reference. Codes are delta-encoded."""
    set_idx = entries["owner"].to_numpy()
    codes = entries["code"].to_numpy()
    has_entries = np.bincount(set_idx, minlength=len(sets)) > 0
    entries = _replace_columns(
        entries,
        owner=has_entries.cumsum(dtype=np.int32)[set_idx] - 1,
        code=np.diff(codes, prepend=0),
    )
    return {
        "sets": [_serialize_table(sets.filter(has_entries))],
        "entries": [_serialize_table(entries)],
    }


def _replace_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_pack(pack: dict) -> tuple[pa.Table, pa.Table]:
    """Deserialize the ``sets`` and ``entries`` tables written by :func:`_serialize_pack`."""
    sets, entries = (
        pa.ipc.open_stream(pack[name]).read_all() for name in ("sets", "entries")
    )
    return sets, _replace_columns(entries, code=entries["code"].to_numpy().cumsum())


def _route_packs_to_tiles(
    n_blocks: int,
    min_shared: int,
    min_fraction: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each pack to the tiles of its block, filtered to the entries each tile needs."""
    for pack in (pack for batch in batches for pack in batch.to_pylist()):
        sets, entries = _deserialize_pack(pack)
        routes = pc.list_flatten(entries["routes"]).to_numpy().reshape(len(entries), -1)
        entries = entries.drop_columns("routes")
        set_idx = entries["owner"].to_numpy()
        is_member = _is_membership(entries)
        set_sizes = sets["size"].to_numpy()
        max_unshared = set_sizes - np.maximum(
            np.ceil(min_fraction * set_sizes), min_shared
        )
        for other_block in range(n_blocks):
            is_needed = (
                (routes[:, other_block // 64] >> (other_block % 64)) & 1
            ).astype(bool)
            # Assume a set's entries in other packs are shared, so a set that could meet the threshold is never pruned.
            is_needed &= (
                np.bincount(set_idx[is_member & ~is_needed], minlength=len(sets))
                <= max_unshared
            )[set_idx]
            if is_needed.any():
                low_block, high_block = sorted((pack["block"], other_block))
                tile, block = np.int32(
                    [[high_block * (high_block + 1) // 2 + low_block], [pack["block"]]]
                )
                yield pa.record_batch(
                    {
                        "tile": tile,
                        "block": block,
                        **_serialize_pack(sets, entries.filter(is_needed)),
                    }
                )


def _build_block_pairs(
    packs: Sequence[dict], value_cols: Sequence[str]
) -> list[tuple[Block, Block]]:
    """Return a tile's blocks in both orders, one self-pair for a diagonal tile, or no pairs if a block has no packs."""
    if not packs:
        return []
    high_block = (math.isqrt(8 * packs[0]["tile"] + 1) - 1) // 2
    block_ids = {packs[0]["tile"] - high_block * (high_block + 1) // 2, high_block}
    if block_ids != {pack["block"] for pack in packs}:
        return []
    tables_by_block = {
        block_id: _merge_packs([pack for pack in packs if pack["block"] == block_id])
        for block_id in sorted(block_ids)
    }
    codes = np.concatenate(
        [entries["code"].to_numpy() for _, entries in tables_by_block.values()]
    )
    codes, counts = np.unique(codes, return_counts=True)
    elements = pa.array(codes[np.argsort(counts, kind="stable")])
    blocks = [
        _build_block(block_id, *tables, elements, value_cols)
        for block_id, tables in tables_by_block.items()
    ]
    return list(zip(blocks, blocks[::-1]))


def _merge_packs(packs: Sequence[dict]) -> tuple[pa.Table, pa.Table]:
    """Deserialize and concatenate one block's packs, deduplicating sets that span several packs."""
    sets, entry_tables = zip(*map(_deserialize_pack, packs))
    offsets = np.cumsum([0, *map(len, sets)])
    sets = pa.concat_tables(sets)
    set_codes = _factorize_ids(sets["set_id"].combine_chunks())
    set_idx = np.concatenate(
        [
            set_codes[offset + table["owner"].to_numpy()]
            for offset, table in zip(offsets, entry_tables)
        ]
    )
    return sets.take(np.unique(set_codes, return_index=True)[1]), _replace_columns(
        pa.concat_tables(entry_tables), owner=set_idx
    )


def _build_block(
    block_id: int,
    sets: pa.Table,
    entries: pa.Table,
    elements: pa.Array,
    value_cols: Sequence[str],
) -> Block:
    set_idx = entries["owner"].to_numpy()
    element_idx = pc.index_in(entries["code"], elements).to_numpy()
    order = np.argsort(encode_pair_keys(set_idx, element_idx))
    is_member = _is_membership(entries)[order]
    member_rows = order[is_member]
    request_rows = order[~is_member]
    requests = None
    if "asked_id" in entries.column_names:
        requests = BlockRequests(
            set_idx[request_rows],
            element_idx[request_rows],
            entries["asked_id"].combine_chunks().take(request_rows),
        )
    return Block(
        block_id,
        sets["set_id"].combine_chunks(),
        sets["size"].to_numpy(),
        sets["in_focus"].to_numpy(),
        Lists(
            set_idx[member_rows], element_idx[member_rows], (len(sets), len(elements))
        ),
        {name: entries[name].take(member_rows).to_numpy() for name in value_cols},
        requests,
    )
