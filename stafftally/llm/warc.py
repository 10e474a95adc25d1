"""Write web pages to WARC archives and read archives back into complete payloads.

Identical payloads are deduplicated with revisit records. Long responses are split into a first
segment and continuation records, which the reader reassembles even if they span several files.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from stafftally.files import open_file, replace_file
from stafftally.llm.tables import deduplicate_by_key, prefiltered_join, stage
from stafftally.llm.tasks import map_partitions, map_rows
from stafftally.llm.warc_format import (
    HTTP_RESPONSE_HEADERS,
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from stafftally.operators.relational import lookup_join
from stafftally.workspace import qualified_path

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_BATCH_BYTES = 1 << 22

# WARC headers extracted by the reader, keyed by column name.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "origin": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_CONTENT_SCHEMA = (
    "payload binary, payload_bytes long, payload_digest string, problem string"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds in bytes for file rollover, segmentation, chunking and deduplication."""

    file_bytes: int = 1 << 26  # roll over to a new file once this size is reached
    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    min_revisit_bytes: int = 0  # smaller payloads are not deduplicated


def _encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _serialize_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    def make_record_id(page_id: int, segment: int = 1) -> str:
        name = f"{date}/{page['sha1'].hex()}/{page_id}/{segment}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page_id = page["page_id"]
    segment_bytes = layout.segment_bytes
    target_uri = quote(page["url"] or f"urn:page:{page_id}", _URI_SAFE_CHARS)
    common_headers = {"WARC-Date": date, "WARC-Target-URI": target_uri}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{_encode_digest(page['sha1'])}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if page["holder"] not in (None, page_id):
        headers |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
        yield serialize_record(
            headers | {"WARC-Refers-To": make_record_id(page["holder"])},
            HTTP_RESPONSE_HEADERS,
        )
        return
    block = HTTP_RESPONSE_HEADERS + encode_chunked(page["payload"], layout.chunk_bytes)
    for segment_number, offset in enumerate(range(0, len(block), segment_bytes), 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(page_id, segment_number),
            }
            headers |= common_headers | {
                "WARC-Segment-Origin-ID": make_record_id(page_id)
            }
            if offset + segment_bytes >= len(block):
                headers["WARC-Segment-Total-Length"] = len(block)
        if len(block) > segment_bytes:
            headers["WARC-Segment-Number"] = segment_number
        yield serialize_record(headers, block[offset : offset + segment_bytes])


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write each page's UTF-8 encoded `html` as a WARC record and return each file's `path`.

    Among pages with identical payloads, the one with the largest `page_id` is written as the
    response and the rest as revisit records. File names are unique, so nothing is overwritten.
    Use the returned paths, which exclude files left by failed task attempts.

    A null `html` becomes an empty payload, and a missing `url` becomes `urn:page:<page_id>`. Rows
    with a null id are dropped, ids are deduplicated and other columns are ignored.
    """
    root = qualified_path(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches):
        slices = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in slices)
        records = chain.from_iterable(
            _serialize_page_records(page, date, layout) for page in rows
        )
        for first_record in records:
            with replace_file(path := f"{root}/{uuid.uuid4().hex}.warc.gz") as stream:
                for record in chain([first_record], records):
                    stream.write(gzip.compress(record, compresslevel=3, mtime=0))
                    if stream.tell() >= layout.file_bytes:
                        break
            yield [[path]]

    columns = (
        "bigint(page_id) AS page_id",
        "url",
        "cast(coalesce(html, '') AS binary) AS payload",
    )
    pages = deduplicate_by_key(pages.selectExpr(*columns), "page_id", "payload")
    # Deduplicate on SHA-256, since the SHA-1 digest used by WARC is open to collision attacks.
    pages = pages.withColumn("identity", unhex(sha2("payload", 256)))
    by_payload = pages.filter(length("payload") >= layout.min_revisit_bytes).groupBy(
        "identity"
    )
    canonical_pages = by_payload.agg(
        F.max("page_id").alias("holder"), count("*").alias("copies")
    )
    pages = prefiltered_join(
        pages, canonical_pages.filter("copies > 1").drop("copies"), "identity", "left"
    )
    pages = pages.drop("identity").withColumn("sha1", unhex(F.sha1("payload")))
    return stage(map_partitions(pages, write_partition, "path string"), "archive-files")


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `path` of every .warc and .warc.gz file under `directory`."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(directory)
        .select("path")
    )


def _parse_response_content(block: bytes, declared_digest: str | None) -> tuple:
    """Parse and validate a complete response block, returning the `_CONTENT_SCHEMA` values."""
    try:
        payload = extract_http_payload(block)
    except ValueError as error:
        return None, None, None, str(error)
    sha1 = hashlib.sha1(payload).digest()
    algorithm, _, expected_digest = (declared_digest or "").upper().partition(":")
    if algorithm == "SHA1" and expected_digest not in (
        _encode_digest(sha1),
        sha1.hex().upper(),
    ):
        return None, None, None, "payload digest differs"
    return payload, len(payload), _encode_digest(sha1), None


def _read_file_records(path: str) -> Iterator[tuple]:
    """Yield each record's headers and content. Segment blocks are left unparsed for reassembly."""
    with open_file(path) as raw:
        stream = io.BufferedReader(raw)
        stream = (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )
        try:
            for headers, block in parse_records(stream):
                row = {
                    column: headers.get(name)
                    for column, name in _HEADER_BY_COLUMN.items()
                }
                if row["segment"]:
                    yield *row.values(), block, None, None, None, None
                elif row["record_type"] == "response":
                    yield *row.values(), None, *_parse_response_content(
                        block, row["declared_digest"]
                    )
                elif row["record_type"] == "revisit":
                    yield *row.values(), None, None, None, None, None
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield *[None] * (
                len(_HEADER_BY_COLUMN) + 4
            ), f"unreadable rest of {path}: {error}"


def _read_records(files: DataFrame) -> DataFrame:
    def read_partition(batches):
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            rows, buffered_bytes = [], 0
            for row in _read_file_records(path):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row if isinstance(value, str | bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
            if rows:
                yield list(zip(*rows))

    schema = ", ".join(
        [
            *(f"{column} string" for column in _HEADER_BY_COLUMN),
            "block binary",
            _CONTENT_SCHEMA,
        ]
    )
    paths = files.select("path").repartition(max(files.count(), 1))
    numeric_cols = ("page_id", "segment", "total_length")
    casts = {name: col(name).try_cast("long") for name in numeric_cols}
    return map_partitions(paths, read_partition, schema).withColumns(casts)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble one response per origin id from its sorted, deduplicated segments."""

    def merge_segments(record_id, page_id, url, declared_digest, total_length, parts):
        block = b"".join(part["block"] for part in parts)
        if [part["segment"] for part in parts] != list(range(1, len(parts) + 1)):
            content = None, None, None, "segments missing or in conflict"
        elif len(block) != total_length:
            content = None, None, None, "total length differs or is missing"
        else:
            content = _parse_response_content(block, declared_digest)
        yield record_id, "response", page_id, url, *content

    metadata_cols = ("page_id", "url", "declared_digest", "total_length")
    grouped = segments.groupBy(coalesce("origin", "record_id").alias("record_id")).agg(
        *(F.max(name).alias(name) for name in metadata_cols),
        array_distinct(sort_array(collect_list(struct("segment", "block")))).alias(
            "parts"
        ),
        bool_and(col("record_type").isin("response", "continuation")).alias("wanted"),
    )
    schema = f"record_id string, record_type string, page_id long, url string, {_CONTENT_SCHEMA}"
    return map_rows(grouped.filter("wanted").drop("wanted"), merge_segments, schema)


def read_archives(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Stream the files listed in `path` on the executors; return one row per response or revisit.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to` (for a revisit, the
    page id of its response), `payload` (if `with_payloads`), `payload_bytes`, `payload_digest`
    (base32 SHA-1 of the payload as read) and `problem`. A revisit gets the payload of its response.

    Corrupt data does not fail the read. A record with invalid segments, total length, framing or
    digest has `problem` set and no payload. If the rest of a file is unreadable, one extra row
    reports it in the same way.
    """
    drop_cols = [] if with_payloads else ["payload"]
    records = stage(_read_records(files).drop(*drop_cols), "archive-records")
    reassembled = stage(
        _reassemble_segments(records.filter("block IS NOT NULL")).drop(*drop_cols),
        "reassembled",
    )
    unsegmented = records.filter("block IS NULL")
    responses = (
        unsegmented.filter("NOT record_type <=> 'revisit'")
        .select(*reassembled.columns)
        .union(reassembled)
    )

    metadata_cols = ["record_id", "record_type", "page_id", "url"]
    content_cols = [name for name in reassembled.columns if name not in metadata_cols]
    originals = responses.filter("problem IS NULL AND record_id IS NOT NULL")
    originals = originals.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *content_cols
    )
    revisits = unsegmented.filter("record_type = 'revisit'").select(
        *metadata_cols, "refers_to_record"
    )
    join_key = "refers_to_record"
    originals = prefiltered_join(
        originals, revisits.select(join_key).distinct(), join_key, "left_semi"
    )
    revisits = lookup_join(revisits, originals.dropDuplicates([join_key]), [join_key])
    unmatched_error = when(
        col("payload_digest").isNull(), "revisited response missing or damaged"
    )
    revisits = revisits.withColumn("problem", unmatched_error)
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.select(*metadata_cols, "refers_to", *content_cols)
