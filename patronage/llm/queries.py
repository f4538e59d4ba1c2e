"""Predefined queries that run each operator over a full corpus table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.best_fit import pack_whole_documents
from patronage.llm.bpe import decode_ids, encode_texts, load_vocabulary
from patronage.llm.chunks import get_tokenizer_path
from patronage.llm.embedding_dedup import find_near_duplicate_vectors
from patronage.llm.expressions import WHITESPACE_CHARS
from patronage.llm.jaccard_join import jaccard_components
from patronage.llm.language import fit_language_filters, identify_languages
from patronage.llm.packing import pack_documents
from patronage.llm.quality import fit_ratio_model, score_quality
from patronage.llm.substring_dedup import remove_repeats
from patronage.llm.tables import read_corpus_table, read_trusted_ids
from patronage.llm.token_counts import count_tokens
from patronage.llm.url_filter import Rule, filter_urls, fit_url_model, label_by_keywords
from patronage.llm.warc_captures import assemble_captures
from patronage.llm.warc_records import PAGE_ID_FIELD, read_records, write_archives
from patronage.llm.whitening import (
    fit_whitening,
    quantize_embeddings,
    identity_error,
    whiten,
)
from patronage.plans.lineage import materialize, new_scratch_path

SEQUENCE_TOKENS = 4096
SHORT_SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
WHITENED_COMPONENTS = 8

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# URL keywords that indicate gambling, drug, adult or piracy spam.
SPAM_WORDS = (
    "bets betting casino casinos cialis escort escorts jackpot keygen payday pills poker porn roulette slots viagra "
    "warez xxx"
).split()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's location in training sequences that preserve the corpus's source mixture."""
    return build_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` and return each piece's location, token ids and their checksum."""
    pieces = pack_documents(
        documents,
        get_tokenizer_path("word_bpe_49k.json"),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = load_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary, keep=["doc_id", "ids"]).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9 and select one to keep per cluster."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep flag, using trusted documents as the target distribution."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        documents, fit_ratio_model(documents, read_trusted_ids(spark, data_dir))
    )
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the record metadata for each page."""
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_path)
    captures = assemble_captures(
        read_records(spark, archive_path, strict=True).drop(
            "payload", "http_head", "file"
        )
    )
    page_id_expr = f"bigint(filter(metadata.fields, field -> field.name = '{PAGE_ID_FIELD}')[0].value) AS page_id"
    response_cols = (
        f"response.{name}"
        for name in ("payload_bytes", "payload_digest", "record_type", "refers_to")
    )
    pages = materialize(captures.selectExpr("capture_id", page_id_expr, *response_cols))

    page_id_lookup = pages.selectExpr("capture_id AS refers_to", "page_id AS stored_id")
    revisits = pages.where("refers_to IS NOT NULL").join(
        page_id_lookup, "refers_to", "left"
    )
    resolved = pages.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "stored_id AS refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a spam classifier when no rule matches."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, URL_RULES, fit_url_model(label_by_keywords(pages, SPAM_WORDS))
    ).drop("url")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 5 = 0 AS held_out"
    )
    filters = fit_language_filters(documents.where("NOT held_out"))
    return identify_languages(documents, filters, keep=["doc_id", "held_out"])


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's removed word count and a digest of the rest."""
    normalized_text = (
        f"trim(regexp_replace(nvl(text, ''), r'[{WHITESPACE_CHARS}]+', ' '))"
    )
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into short sequences and return their locations, splitting only oversized documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    pieces = pack_whole_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SHORT_SEQUENCE_TOKENS
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's leading whitened components, their explained variance, and the whitening error.

    ``deviation`` is ``n * n`` times a point's squared distance from the mean. It is exact, or null on 64-bit overflow.
    """
    points = materialize(
        quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    )
    model = fit_whitening(points, WHITENED_COMPONENTS)
    whitened = materialize(
        whiten(points, model).select(
            "vec_id", "whitened", model.deviation().alias("deviation")
        )
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (axis, whitened)"
    ).select(
        "vec_id",
        F.expr("axis + 1 AS component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained().tolist())
        .cast("array<double>")[F.col("axis")]
        .alias("explained"),
        F.lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
    )
