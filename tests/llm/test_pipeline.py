import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from patronage.llm import tables
from patronage.llm.chunks import get_tokenizer_path
from patronage.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from patronage.plans.lineage import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, run_corpus_sql, add_conflicting_columns
from tests.support import create_df


@pytest.fixture
def planted(corpus_dir):
    """Return synthetic documents, mostly built from the words of clean ones, that each target one pipeline stage."""
    clean_texts_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en' ORDER BY doc_id"
    words = " ".join(
        text for (text,) in run_corpus_sql(clean_texts_sql, corpus_dir).fetchall()
    ).split()[::-3]
    original, passage = words[:300], words[300:360]
    return {
        2000: " ".join(original),
        2001: "Это совсем другой язык, которого нет ни в одном из образцов для обучения.",
        2002: " ".join(f"{word}###" for word in words[400:600]),
        2003: " ".join([*original[:150], "the", *original[150:]]),
        2004: " ".join([*words[600:700], "left", *passage]),
        2005: " ".join([*passage, "right", *words[700:800]]),
    }


def test_each_stage_removes_its_target_cases(spark, corpus_dir, planted):
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in planted.items()]
    rows += [rows[0], (None, planted[2000], "en", "src0", None)]
    docs, texts_by_stage = (
        read_corpus_table(spark, corpus_dir, "documents").union(
            create_df(spark, DOCUMENTS_SCHEMA, rows)
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(
                spark,
                add_conflicting_columns(
                    docs, "score", "kept", "component_id", "n_words"
                ),
                corpus_dir,
            )
        )
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        texts_by_stage.append(
            dict(docs.where("doc_id >= 2000").select("doc_id", "text").collect())
        )
    assert [sorted(planted.keys() - retained) for retained in texts_by_stage[:3]] == [
        [2001],
        [2001, 2002],
        [2001, 2002, 2003],
    ]
    assert texts_by_stage[3][2000] == planted[2000]
    assert texts_by_stage[3][2004].endswith(" left ") and texts_by_stage[3][
        2005
    ].startswith("right ")
    assert docs.where("doc_id >= 2000 AND n_chars = length(text)").count() == 3

    pieces = corpus_pipeline.pack_sequences(
        spark,
        add_conflicting_columns(docs, "ids", "lane", "start", "length"),
        corpus_dir,
    )
    assert {row.doc_id for row in pieces.collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_language_filter_drops_unknown_languages_in_same_script_and_keeps_bilingual_texts(
    spark, medium_dir
):
    # Synthetic sentences in Swahili, Finnish, Italian and Dutch.
    unknown_lang_texts = [
        "Watoto wanapenda kucheza mpira uwanjani kila siku baada ya masomo yao kumalizika shuleni.",
        "Lapset leikkivät mielellään pihalla joka päivä, kun koulutunnit ovat päättyneet ja aurinko paistaa.",
        "I bambini giocano volentieri nel cortile ogni giorno, quando le lezioni della scuola sono finite.",
        "De kinderen spelen elke dag graag op het plein, wanneer de lessen op school afgelopen zijn.",
    ]
    corpus_df = read_corpus_table(spark, medium_dir, "documents")
    clean_text_sql = "SELECT arg_max(text, doc_id) FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 600"
    excerpts = [
        text[:600]
        for (text,) in run_corpus_sql(
            f"{clean_text_sql} GROUP BY lang", medium_dir
        ).fetchall()
    ]
    bilingual_texts = [
        f"{first} {second}"
        for first in excerpts
        for second in excerpts
        if first < second
    ]
    synthetic_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(-1, text, None, None, None) for text in unknown_lang_texts + bilingual_texts],
    )

    filtered_df = materialize(
        corpus_pipeline.keep_known_languages(
            spark, corpus_df.union(synthetic_df), medium_dir
        )
    )
    assert sorted(
        row.text for row in filtered_df.where("doc_id < 0").collect()
    ) == sorted(bilingual_texts)
    assert (
        len(bilingual_texts) == 6
        and filtered_df.where("doc_id >= 0").count() >= 0.99 * corpus_df.count()
    )


def test_written_sequences_contain_tokens_of_all_retained_documents(
    spark, corpus_dir, tmp_path, monkeypatch
):
    retained_texts = {}

    def spy_pack_sequences(session, docs, data_dir):
        retained_texts.update(docs.select("doc_id", "text").collect())
        return corpus_pipeline.pack_sequences(session, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:-1], ("packing", spy_pack_sequences)],
    )
    corpus_pipeline.main(
        corpus_dir, str(tmp_path / "pieces"), str(tmp_path / "sequences")
    )
    pieces = []
    ids_by_doc = {doc_id: [] for doc_id in retained_texts}
    for sequence in spark.read.parquet(str(tmp_path / "sequences")).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [0] * (4096 - sequence.n_tokens)
        pieces += [
            (piece.start, piece.doc_id, ids[piece.offset : piece.offset + piece.length])
            for piece in sequence.pieces
        ]
    for _, doc_id, ids in sorted(pieces):
        ids_by_doc[doc_id] += ids
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    assert ids_by_doc == {
        doc: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc, text in retained_texts.items()
    }
    assert len(retained_texts) > 100 and spark.read.parquet(
        str(tmp_path / "pieces")
    ).count() == len(pieces)


@pytest.mark.parametrize("limit, is_broadcast", [(3, True), (1, False)])
def test_duplicates_are_broadcast_only_within_row_limit(
    spark, like_a_cluster, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", limit)
    texts = [
        "one two three",
        "One two three",
        "one  two three",
        "four five",
        None,
        None,
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 3, 4, 5]
    assert (
        "BroadcastHashJoin"
        in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_fully_filtered_corpus_returns_no_pieces(spark, tmp_path):
    rows = [(None, None, None, None, None), (1, "", "en", "src0", 0)]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id bigint, quality int, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (
        corpus_pipeline.keep_known_languages(
            spark, create_df(spark, DOCUMENTS_SCHEMA, []), str(tmp_path)
        ).collect()
        == []
    )
