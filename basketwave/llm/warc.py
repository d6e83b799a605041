"""Write pages to WARC archives and read them back, reassembling segmented records.

A record's segments may appear in any order and in any archive. The reader shuffles only the segments,
groups them by origin ID, sorts them by number and validates them against the declared total length.
Chunked transfer encoding is decoded last, because segment boundaries can fall anywhere in its framing.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.llm.lookups import salted_left_join
from basketwave.llm.tasks import map_rows, create_output_folder, published
from basketwave.llm.warc_format import (
    extract_http_payload,
    build_http_response,
    parse_records,
    serialize_record,
)
from basketwave.operators.joins import join_on, disable_broadcast
from basketwave.sources.executors import resolve_filesystem
from basketwave.sources.folders import materialize

# The standard WARC profile URI for revisit records with an identical payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_NOT_IN_URLS = re.compile(r"[\x00-\x20\x7f]")

_ABOUT = "record_id string, record_type string, page_id long, url string, date string, refers_to_record string"
_RECORDS = f"{_ABOUT}, payload binary, problem string"
_SEGMENTS = "origin string, number long, total_length long, fields map<string, string>, block binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 1 << 14,
    chunk_bytes: int = 1 << 12,
    archive_bytes: int = 1 << 27,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to an empty folder and return each archive's file name and size.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page_id (nulls last) is
    written as a response, and the rest, including its own duplicate rows, as revisits. Null html becomes
    an empty payload, a null url becomes ``about:blank``, and spaces and control characters in urls are
    percent-encoded. A block longer than ``segment_bytes`` is split into continuation records, which roll
    over to the next archive if the current one is full. Records are dated ``captured_at`` (default: now).
    Other columns are ignored, and empty input writes no archives.
    """
    output_path = create_output_folder(pages.sparkSession, folder).path
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_rows(rows):
        for (page_id, digest), group in groupby(rows, itemgetter(0, 1)):
            for duplicate_index, (_, _, url, payload, original_page_id) in enumerate(
                group
            ):
                fields = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": _make_record_id(page_id, digest, duplicate_index),
                    "WARC-Date": warc_date,
                    "WARC-Target-URI": (
                        _NO_URL
                        if url is None
                        else _NOT_IN_URLS.sub(lambda match: quote(match[0]), url)
                    ),
                    "WARC-Page-ID": page_id,
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if original_page_id is not None or (
                    duplicate_index and len(payload) >= min_revisit_bytes
                ):
                    original_record_id = _make_record_id(
                        page_id if original_page_id is None else original_page_id,
                        digest,
                        0,
                    )
                    fields |= {
                        "WARC-Type": "revisit",
                        "WARC-Profile": _SAME_PAYLOAD,
                        "WARC-Refers-To": original_record_id,
                    }
                    payload = None
                yield from _segment_record(
                    fields, build_http_response(payload, chunk_bytes), segment_bytes
                )

    def write_partition(rows):
        gzip_members = (
            gzip.compress(record, compresslevel=1, mtime=0)
            for record in serialize_rows(rows)
        )
        for archive_index, first_member in enumerate(gzip_members):
            file_name = f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
            with published(f"{output_path}/{file_name}") as stream:
                size = stream.write(first_member)
                while size < archive_bytes and (member := next(gzip_members, None)):
                    size += stream.write(member)
            yield file_name, size

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("long").alias("page_id")
    url = F.col("url").cast("string").alias("url")
    payloads_df = pages.select(
        page_id, F.sha2(payload, 256).alias("digest"), url, payload.alias("payload")
    )
    revisits = _find_revisits(
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
    )
    joined_df = join_on(
        payloads_df,
        disable_broadcast(revisits),
        ["page_id", "digest"],
        "left",
        null_safe=True,
    )
    sorted_df = joined_df.sortWithinPartitions("page_id", "digest", "url")
    return materialize(
        map_rows(sorted_df, write_partition, "file string, size long"), "archives"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, returning one row per logical record.

    Columns are record_id, record_type, page_id, url, date, refers_to_record, payload and problem.
    Revisits have no payload; see ``resolve_revisits``. Nothing is dropped silently: missing or
    conflicting segments, a total length or SHA-256 digest mismatch and malformed chunks each produce
    a row with a ``problem`` and no payload, as does a parse error that stops an archive from being read
    further. Duplicate segments are counted once.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    unsegmented_df = map_rows(archives, _read_unsegmented_records, _RECORDS)
    return unsegmented_df.union(
        _reassemble_segments(map_rows(archives, _read_segments, _SEGMENTS))
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy ``columns`` to each revisit from the record it refers to, and add that record's page_id as ``refers_to``.

    The values are null if the referenced record is missing. Pass ``payload`` itself, or columns derived from it.
    """
    records = materialize(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_values = F.struct(F.col("page_id").alias("refers_to"), *columns)
    by_record_id = records.filter(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = by_record_id.agg(F.max(original_values).alias("facts"))
    revisits = salted_left_join(
        records.filter(is_revisit),
        originals.dropna(),
        ["refers_to_record"],
        "record_id",
    )
    resolved_df = revisits.withColumns(
        {name: F.col("facts")[name] for name in ("refers_to", *columns)}
    ).drop("facts")
    return resolved_df.unionByName(
        records.filter(~is_revisit), allowMissingColumns=True
    )


def _find_revisits(payloads_df: DataFrame) -> DataFrame:
    """Return the page_id and digest of each page that duplicates the payload of an ``original`` with a smaller id."""
    digests = materialize(payloads_df.select("page_id", "digest"), "payload-digests")
    duplicates = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    joined_df = salted_left_join(digests, duplicates.drop("n"), ["digest"], "page_id")
    return joined_df.filter(
        "original IS NOT NULL AND NOT original <=> page_id"
    ).distinct()


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _segment_record(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    yield serialize_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, offset in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if offset + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_fields, block[offset : offset + segment_bytes]
        )


def _iter_raw_records(
    paths: Iterator[tuple[str]],
) -> Iterator[tuple[dict, bytes, str | None]]:
    """Stream (fields, block, problem) for each physical record in the archives."""
    for (path,) in paths:
        filesystem, file_path = resolve_filesystem(path)
        with filesystem.open_input_stream(file_path, compression=None) as raw_stream:
            stream = io.BufferedReader(raw_stream, 1 << 20)
            try:
                for fields, block in parse_records(
                    gzip.GzipFile(fileobj=stream)
                    if file_path.endswith(".gz")
                    else stream
                ):
                    yield fields, block, None
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield {}, b"", f"{path}: {error}"


def _read_unsegmented_records(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
    return (
        _decode_record(*record)
        for record in _iter_raw_records(paths)
        if "warc-segment-number" not in record[0]
    )


def _read_segments(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
    for fields, block, _ in _iter_raw_records(paths):
        if "warc-segment-number" in fields:
            origin_id = fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            )
            segment_number = _parse_bigint(fields["warc-segment-number"])
            total_length = _parse_bigint(fields.get("warc-segment-total-length"))
            yield origin_id, segment_number, total_length, (
                fields if segment_number == 1 else None
            ), block


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into records. Each group is a single record, so it is no larger than its output row."""
    grouped_df = segments.groupBy("origin").agg(
        F.sort_array(
            F.array_distinct(F.collect_list(F.struct("number", "block")))
        ).alias("parts"),
        F.first("fields", ignorenulls=True).alias("fields"),
        F.max("total_length").alias("total_length"),
    )
    is_contiguous = F.col("parts.number") == F.sequence(
        F.lit(1), F.size("parts").cast("long")
    )
    actual_length = F.aggregate(
        "parts.block", F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    problem_col = F.when(
        ~is_contiguous | F.col("total_length").isNull(),
        "segments are missing or in conflict",
    ).when(
        actual_length != F.col("total_length"),
        "the segments do not have their total length",
    )

    def decode_partition(rows):
        for origin_id, fields, blocks, problem in rows:
            yield _decode_record(
                dict(fields or {"warc-record-id": origin_id}), b"".join(blocks), problem
            )

    return map_rows(
        grouped_df.select(
            "origin", "fields", "parts.block", problem_col.alias("problem")
        ),
        decode_partition,
        _RECORDS,
    )


def _decode_record(fields: dict, block: bytes, problem: str | None) -> tuple:
    record_type = fields.get("warc-type")
    payload = None
    if not problem and record_type != "revisit":
        try:
            payload = (
                extract_http_payload(block)
                if fields.get("content-type", "").startswith("application/http")
                else block
            )
        except ValueError as error:
            problem = str(error)
    digest_match = re.fullmatch(
        r"sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "").lower()
    )
    if (
        payload is not None
        and digest_match
        and digest_match[1] != hashlib.sha256(payload).hexdigest()
    ):
        payload = None
        problem = "the payload does not have its digest"
    url = fields.get("warc-target-uri")
    page_metadata = (
        _parse_bigint(fields.get("warc-page-id")),
        None if url == _NO_URL else url,
        fields.get("warc-date"),
    )
    return (
        fields.get("warc-record-id"),
        record_type,
        *page_metadata,
        fields.get("warc-refers-to"),
        payload,
        problem,
    )


def _parse_bigint(value: str | None) -> int | None:
    """Parse a header value as a bigint, returning ``None`` if it is missing, malformed or out of range."""
    number = int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None
