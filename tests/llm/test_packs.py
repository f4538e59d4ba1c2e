import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import packs
from patronage.llm.packs import (
    BUCKET_BYTES,
    HOP_BITS,
    hash_to_bucket,
    plan_route,
    unpack,
)
from patronage.llm.words import mix64

INT64_DTYPE = np.dtype("<i8")


@pytest.mark.parametrize(
    ("text_bytes", "n_hops"),
    [(BUCKET_BYTES, 1), (25 * 10**9, 1), (10**14, 2), (10**15, 3)],
)
def test_shuffle_fan_out_is_bounded_for_any_corpus_size(text_bytes, n_hops):
    route = plan_route(INT64_DTYPE, text_bytes // BUCKET_BYTES)
    records = np.arange(100_000)
    assert len(route.open_bits) == n_hops
    assert len(route.send(records, mix64(records))) <= 2**HOP_BITS
    assert len(route.send(records[:0], mix64(records[:0]))) == 0


@pytest.mark.parametrize("hop_bits", [2, 6])
def test_each_record_is_routed_to_its_bucket_once_with_role_preserved(
    spark, monkeypatch, hop_bits
):
    monkeypatch.setattr(packs, "HOP_BITS", hop_bits)
    route = plan_route(INT64_DTYPE, 50)
    batches = np.arange(6_000).reshape(6, -1)
    packed_table = pa.Table.from_batches(
        route.send(records, mix64(records), n % 2) for n, records in enumerate(batches)
    )
    received = []
    for row in route.deliver(spark.createDataFrame(packed_table)).collect():
        records = unpack(row.pack, INT64_DTYPE)
        assert set(hash_to_bucket(mix64(records), 50)) == {row.bucket}
        assert set(records // 1_000 % 2) == {row.role}
        received.extend(records)
    assert sorted(received) == list(range(6_000))
