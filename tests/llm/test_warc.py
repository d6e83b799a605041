import gzip
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketwave.llm.warc import read_archives, resolve_revisits, write_archives
from basketwave.llm.warc_format import (
    extract_http_payload,
    build_http_response,
    serialize_record,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    collect_by_id,
    generate_text,
    table,
)

# A synthetic response with a chunk extension and a trailer.
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;x=1\r\nhello\r\nA\r\n, \r\n0\r\n\r\nw\r\n0\r\nExpires: 0\r\n\r\n"
)
PAYLOAD = b"hello, \r\n0\r\n\r\nw"


def segments(name, message=CHUNKED_RESPONSE, total=None, **extra_headers):
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
        "WARC-Segment-Number": 1,
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    return [
        serialize_record(first_headers | extra_headers, message[:50]),
        serialize_record(
            continuation_headers | {"WARC-Segment-Number": 2}, message[50:63]
        ),
        serialize_record(
            continuation_headers
            | {
                "WARC-Segment-Number": 3,
                "WARC-Segment-Total-Length": total or len(message),
            },
            message[63:],
        ),
    ]


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_framing_round_trip(payload, chunk_bytes):
    message = build_http_response(payload, chunk_bytes)
    assert extract_http_payload(message) == payload
    with pytest.raises(ValueError):
        extract_http_payload(message[:-6])


def test_segmented_pages_round_trip_across_archives(spark, tmp_path):
    large_text = generate_text(0, 60_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 9
    htmls = [
        *EDGE_CASE_TEXTS,
        None,
        large_text,
        warc_like_text,
        large_text,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        *[generate_text(1, 50)] * 200,
    ]
    rows = [
        (1000 - n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)
    ]
    files = write_archives(
        table(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        segment_bytes=301,
        chunk_bytes=64,
        archive_bytes=50_000,
    )
    assert files.count() > 4
    assert all(
        gzip.decompress((tmp_path / row.file).read_bytes()).startswith(b"WARC/1.1\r\n")
        for row in files.collect()
    )

    actual = collect_by_id(
        resolve_revisits(read_archives(spark, str(tmp_path)), "payload"), "page_id"
    )
    assert len(actual) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = (
            min(other_id for other_id, _, other_html in rows if other_html == html)
            if len(payload) >= 100
            else page_id
        )
        row = actual[page_id]
        assert (row.url, row.payload, row.problem) == (url, payload, None)
        assert (row.record_type, row.refers_to) == (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


def test_handles_duplicate_rows_null_ids_and_malformed_urls(spark, tmp_path):
    text = generate_text(0, 50)
    rows = [
        (1, None, text),
        (1, None, text),
        (None, "a\r\nWARC-Type: x", text),
        (2, "u", "small"),
        (2, "u", "small"),
    ]
    pages = table(spark, rows, PAGES_SCHEMA)
    write_archives(pages, str(tmp_path), segment_bytes=40)
    records = resolve_revisits(read_archives(spark, str(tmp_path)), "payload").collect()
    assert Counter(
        (row.page_id, row.url, row.record_type, row.refers_to, row.payload.decode())
        for row in records
    ) == {
        (1, None, "response", None, text): 1,
        (1, None, "revisit", 1, text): 1,
        (None, "a%0D%0AWARC-Type:%20x", "revisit", 1, text): 1,
        (2, "u", "response", None, "small"): 2,
    }
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_corrupt_records_are_reported_without_affecting_valid_records(spark, tmp_path):
    # These records are synthetic, and all but the first are deliberately corrupted.
    records = [
        *segments("whole")[::-1] * 2,
        *segments("gap")[::2],
        *segments("headless")[1:],
        *segments("endless")[:2],
        *segments("length", total=7),
        *segments("chunks", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        *segments("digest", **{"WARC-Payload-Digest": "sha256:" + "0" * 64}),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + serialize_record({}, b"cut short")[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual = collect_by_id(read_archives(spark, str(tmp_path)), "record_id")
    assert (actual["whole"].payload, actual.pop("whole").problem) == (PAYLOAD, None)
    expected = {
        "gap": "missing",
        "headless": "missing",
        "endless": "missing",
        "length": "total length",
    }
    expected |= {"chunks": "framing", "digest": "digest", None: "cut short"}
    assert actual.keys() == expected.keys()
    assert all(
        actual[name].payload is None and message in actual[name].problem
        for name, message in expected.items()
    )


def test_no_pages(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path)), "payload").collect() == []
    )
