import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronage.llm import batches
from tests.llm.support import EDGE_CASE_TEXTS, TABLES

# These URLs and pages are synthetic test data.
_EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/A?x=/de/",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.com:80/de/",
    "https://a.org?x/fr/",
    "https://Ä.org/fr/x#y://z",
    "x\n://a.example.com/de/ b\r\nWARC-Type: request",
    "://",
    "http://long.org/" + "ab😀/" * 5_000,
]
_EDGE_CASE_HTML = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "é" * 500,
    "x" * 999,
    "x" * 999,
    "\r\n",
    "\r\n\r",
    "a\r\n\r\n\r\n",
]
_EDGE_CASE_HTML += [
    "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    "\ufeff\x00",
    "\r",
    "<p>long</p>\r\n\r\n" * 30_000,
]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Return a directory with the smallest corpus tables plus edge-case rows."""
    source_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    output_dir = tmp_path_factory.mktemp("corpus")
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES}
    rng = np.random.default_rng(0)
    base_vectors = np.array(tables["embeddings"]["embedding"][:20].to_pylist())
    near_duplicates = (
        base_vectors.repeat(3, axis=0)
        + rng.normal(size=(60, 64)) * base_vectors.std() * 0.1
    )
    vectors = [
        *near_duplicates.tolist(),
        base_vectors[0].tolist(),
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": 1000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "embeddings": [
            {"vec_id": 1000 + n, "embedding": vector}
            for n, vector in enumerate(2 * vectors)
        ],
        "pages": [
            {"page_id": 1000 + n, "url": url, "html": html}
            for n, (url, html) in enumerate(
                zip(_EDGE_CASE_URLS, _EDGE_CASE_HTML, strict=True)
            )
        ],
        "labels": [{"doc_id": 1000}, {"doc_id": 1001, "quality": 1}],
        "conversations": [
            {"conv_id": 1000 + n % 7, "turn": n // 14 or None, "text": text}
            for n, text in enumerate(2 * EDGE_CASE_TEXTS)
        ],
    }
    for name, table in tables.items():
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
        )
        pq.write_table(extended_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Put nearly every document in its own slice, forcing matches to go through the shuffle."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 40)
