"""Assemble WARC records into captures, each combining a request, a response and metadata.

A capture's records may be spread across files in any order. They are linked by ``WARC-Concurrent-To``,
which crawlers write in either direction, so links are treated as undirected. Link resolution uses only
ids; record content is shuffled only for the final join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import deduplicate_by_key
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize

_IS_RESPONSE = "record_type IN ('response', 'revisit', 'resource')"
_IS_ATTACHMENT = "record_type IN ('request', 'metadata')"
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``capture_id, target_uri, request, response, metadata``; the last three are full record structs.

    Each response, revisit or resource record defines one capture, keyed by its id. A request or metadata
    record is assigned to the capture it is linked to, directly or through one other record. If several
    match, the nearest is chosen, then the smallest id. A revisit takes the payload of the record it refers
    to, or nulls if that record is missing. Drop the ``payload`` column first if it is not needed.

    Missing parts of a capture are null. Each capture keeps its earliest request and earliest metadata
    record, with ties broken by the smaller id. Additional and unlinked ones get their own rows, so no
    record is lost and row size stays bounded. Other record types, such as ``warcinfo``, and records
    without an id are dropped. Records are deduplicated by id, and empty input returns no rows.
    Extra columns, regardless of name, become fields of the nested structs.
    """
    records = deduplicate_by_key(
        materialize(records.where(f"{_IS_RESPONSE} OR {_IS_ATTACHMENT}")), "record_id"
    )
    record_struct = F.struct(*records.columns)
    assignments = _link_attachments(records)
    captures = _resolve_revisit_payloads(records).select(
        F.col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    for record_type in "request", "metadata":
        nested = records.where(F.col("record_type") == record_type).select(
            "record_id", record_struct.alias(record_type)
        )
        assigned = nested.join(
            assignments.where(F.col("record_type") == record_type), "record_id", "left"
        )
        keyed = assigned.selectExpr(
            "nvl(capture_id, record_id) AS capture_id", record_type
        )
        captures = captures.join(keyed, "capture_id", "full")
    target_uri = "coalesce(response.target_uri, request.target_uri, metadata.target_uri) AS target_uri"
    return captures.selectExpr(
        "capture_id", target_uri, "request", "response", "metadata"
    )


def _link_attachments(records: DataFrame) -> DataFrame:
    """Return ``capture_id, record_type, record_id`` for each capture's earliest request and metadata records."""
    directed_links = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    links = directed_links.union(directed_links.select("other", "record_id"))
    responses = records.where(_IS_RESPONSE).selectExpr("record_id AS other")
    direct_matches = (
        links.join(responses, "other")
        .groupBy("record_id")
        .agg(F.expr("min(other) AS capture_id"))
    )
    attachments = records.where(_IS_ATTACHMENT).select(
        "record_id", "record_type", "date"
    )
    attachments = materialize(attachments.join(direct_matches, "record_id", "left"))

    matched = attachments.where("capture_id IS NOT NULL")
    unmatched = attachments.where("capture_id IS NULL").drop("capture_id")
    if not unmatched.isEmpty():
        two_hop = unmatched.join(links, "record_id").join(
            matched.selectExpr("record_id AS other", "capture_id"), "other"
        )
        matched = matched.unionByName(
            two_hop.groupBy(*unmatched.columns).agg(
                F.expr("min(capture_id) AS capture_id")
            )
        )
    earliest_id = F.expr("min(struct(date, record_id)).record_id AS record_id")
    return matched.groupBy("capture_id", "record_type").agg(earliest_id)


def _resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    originals = records.where(f"{_IS_RESPONSE} AND record_type <> 'revisit'")
    payloads = originals.select(F.col("record_id").alias("refers_to"), *payload_columns)
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    return originals.unionByName(lookup_join(revisits, payloads, "refers_to", "left"))
