"""WARC read and write tests. All pages and archives, including corrupt ones, are synthetic."""

import gzip
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stafftally.llm.warc import (
    ArchiveLayout,
    list_archives,
    read_archives,
    write_archives,
)
from stafftally.llm.warc_format import (
    HTTP_RESPONSE_HEADERS,
    encode_chunked,
    extract_http_payload,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import collect_by_id, make_text, with_conflicting_columns

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=1\r\nhello\r\nb\r\n\r\n0\r\n\r\nmore\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"hello\r\n0\r\n\r\nmore"


def make_warc_record(kind: str, name: str, block: bytes, **fields) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"warc-record-id:\r\n <{name}>"]
    lines += [
        f"WARC-{field.replace('_', '-')}: {value}" for field, value in fields.items()
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_records(
    name: str, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    blocks = [
        CHUNKED_RESPONSE[offset : offset + 9]
        for offset in range(0, len(CHUNKED_RESPONSE), 9)
    ]
    records = [make_warc_record("response", name, blocks[0], Segment_Number=1)]
    for segment_number, block in enumerate(blocks[1:], 2):
        fields = {"Segment_Origin_ID": f"<{name}>", "Segment_Number": segment_number}
        fields |= (
            {"Segment_Total_Length": total} if segment_number == len(blocks) else {}
        )
        records.append(
            make_warc_record("continuation", f"{name}{segment_number}", block, **fields)
        )
    return records


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(
            HTTP_RESPONSE_HEADERS + encode_chunked(payload, chunk_bytes)
        )
        == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"9\r\nhello\r\n0\r\n\r\n", b"-1\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(ValueError, match="chunk"):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_reassembles_and_validates_segments_from_external_archives(spark, tmp_path):
    complete = make_segmented_records("whole")
    gap = make_segmented_records("gap")
    unfinished = make_segmented_records("unfinished")
    assert len(complete) > 10
    uncompressed_records = [
        make_warc_record("warcinfo", "info", b"software: by hand"),
        make_warc_record("response", "plain", b"HTTP/1.1 200 OK\r\n\r\nas is"),
        make_warc_record(
            "response", "forged", CHUNKED_RESPONSE, Payload_Digest="sha1:" + "A" * 32
        ),
        make_warc_record("revisit", "again", b"", Refers_To="<whole>"),
        make_warc_record("revisit", "lost", b"", Refers_To="<gap>"),
        *complete[::-2],
        *gap[:3],
        *gap[4:],
        *unfinished[:-1],
        *make_segmented_records("long", total=len(CHUNKED_RESPONSE) + 1),
        make_warc_record("response", "cut", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, complete[-2::-2] + complete[:2]))
    )
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    error_row, *rows = collect_sorted(records_df, "record_id", "payload", "problem")
    assert error_row[2].endswith("a.warc: record cut short")
    assert rows == [
        ("<again>", PAYLOAD, None),
        ("<forged>", None, "payload digest differs"),
        ("<gap>", None, "segments missing or in conflict"),
        ("<long>", None, "total length differs or is missing"),
        ("<lost>", None, "revisited response missing or damaged"),
        ("<plain>", b"as is", None),
        ("<unfinished>", None, "total length differs or is missing"),
        ("<whole>", PAYLOAD, None),
    ]


@pytest.mark.parametrize("min_revisit_bytes, empty_holder", [(0, 2), (1, None)])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes, empty_holder):
    delimiter_html = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    long_html = make_text(20_000, 0)
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é b\r\nX: 1", delimiter_html),
    ]
    pages += [(4, "u", long_html), (2**40, "v", long_html), (-5, "w", long_html)]
    ignored_rows = [pages[2], (None, "x", "no id")]
    schema = "page_id long, url string, html string"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages + ignored_rows, schema)
    )
    layout = ArchiveLayout(20_000, 5000, 777, min_revisit_bytes)
    files_df = write_archives(pages_df, str(tmp_path), layout)
    actual = collect_by_id(
        read_archives(files_df).select(
            "page_id", "payload", "refers_to", "url", "problem"
        )
    )
    expected_payloads = {i: (html or "").encode() for i, _, html in pages}
    assert {i: row.payload for i, row in actual.items()} == expected_payloads
    expected_refers_to = {
        1: empty_holder,
        2: None,
        3: None,
        4: 2**40,
        -5: 2**40,
        2**40: None,
    }
    assert {i: row.refers_to for i, row in actual.items()} == expected_refers_to
    assert (actual[1].url, actual[3].url) == (
        "urn:page:1",
        "http://a.example/%C3%A9%20b%0D%0AX:%201",
    )
    archives = [gzip.decompress(path.read_bytes()) for path in Path(tmp_path).iterdir()]
    assert len(archives) == files_df.count()
    assert sum(b"WARC-Type: continuation" in archive for archive in archives) > 3
