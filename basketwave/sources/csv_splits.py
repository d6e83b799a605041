"""Split CSV files into record-aligned byte ranges so that large files can be read in parallel.

A newline inside a quoted field does not end a record, and the quote state cannot always be inferred
from nearby bytes. Tasks therefore probe each split speculatively (Ge et al., 2019), once assuming it
starts outside quotes and once inside, to find the first record offset and the final quote state.
Chaining these results from the start of the file yields exact record boundaries.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO, NamedTuple

_BLOCK_BYTES = 1 << 22
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Arrow decompresses files with these extensions as a stream, so they are not splittable.
_COMPRESSED = (".bz2", ".gz", ".lz4", ".zst")
# Estimated cost of opening a file, expressed as the number of bytes readable in the same time.
_OPENING_BYTES = 1 << 18

# A quote starts a quoted field only as the field's first byte. Elsewhere, as in 5" tin, it is a literal.
_UP_TO_CLOSING = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\r\n])"%b|(?<=[^,\r\n])"' % _UP_TO_CLOSING
_REST_OF_FIELD = re.compile(_UP_TO_CLOSING)
_REST_OF_RECORD = re.compile(rb'%b(?:[^"\n]++|%b)*+\n' % (_UP_TO_CLOSING, _QUOTE))
_CLOSED_FIELDS = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE)


class FileSplit(NamedTuple):
    """A byte range of a file, from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    start: int
    end: int


class ProbeResult(NamedTuple):
    """The offset of a split's first record, if any, and whether the split ends inside quotes."""

    first_record: int | None
    ends_inside: bool


def split_file(name: str, size: int, max_bytes: int) -> list[FileSplit]:
    """Divide a file into even splits of at most ``max_bytes``, ignoring record boundaries.

    Compressed files are not divided, and empty files have no splits.
    """
    num_splits = min(size, 1) if name.endswith(_COMPRESSED) else -(-size // max_bytes)
    return [
        FileSplit(name, size * i // num_splits, size * (i + 1) // num_splits)
        for i in range(num_splits)
    ]


def probe_split(file: BinaryIO, split: FileSplit) -> list[ProbeResult]:
    """Probe the lines that begin in the split, returning results for a start outside and inside quotes, in that order."""
    if split.start:
        file.seek(split.start - 1)
        file.readline()
    elif file.read(len(_BYTE_ORDER_MARK)) != _BYTE_ORDER_MARK:
        file.seek(0)
    results = [ProbeResult(None, False), ProbeResult(None, True)]
    line_start = file.tell() if split.start else 0
    while line_start < split.end:
        offset = file.tell()
        lines = (
            file.read(max(min(_BLOCK_BYTES, split.end - offset) - 1, 0))
            + file.readline()
        )
        if not lines:
            break
        results, line_start = [
            _advance_probe(result, lines, offset) for result in results
        ], file.tell()
    return results


def _advance_probe(result: ProbeResult, lines: bytes, offset: int) -> ProbeResult:
    first_record, in_quotes = result
    if first_record is None and not in_quotes:
        first_record = offset
    elif first_record is None and (record_tail := _REST_OF_RECORD.match(lines)):
        first_record = offset + record_tail.end()
    field_tail = _REST_OF_FIELD.match(lines) if in_quotes else None
    if b'"' not in lines or (in_quotes and not field_tail):
        return ProbeResult(first_record, in_quotes)
    return ProbeResult(
        first_record,
        _CLOSED_FIELDS.match(lines, field_tail.end() if in_quotes else 0).end()
        < len(lines),
    )


def align_splits_to_records(
    name: str, size: int, probes: Iterable[list[ProbeResult]]
) -> list[FileSplit]:
    """Return record-aligned splits from probe results in file order. Without probes, the file is not divided."""
    boundaries, in_quotes = {0, size}, False
    for i, results in enumerate(probes):
        first_record, in_quotes = results[in_quotes]
        if i and first_record is not None:
            boundaries.add(first_record)
    return [FileSplit(name, start, end) for start, end in pairwise(sorted(boundaries))]


def compute_bytes_per_task(
    sizes: Iterable[int], num_cores: int, min_bytes: int, max_bytes: int
) -> int:
    """Return the target bytes per task that keeps all cores busy, clamped to the given bounds."""
    return min(
        max(sum(size + _OPENING_BYTES for size in sizes) // num_cores, min_bytes),
        max_bytes,
    )


def assign_splits_to_tasks(
    splits: Iterable[FileSplit], max_bytes: int
) -> Iterator[tuple[int, FileSplit]]:
    """Bin-pack splits into tasks, largest first, and yield ``(task_id, split)`` pairs."""
    task_id, task_bytes = 0, 0
    for split in sorted(splits, key=lambda split: split.start - split.end):
        if task_bytes and task_bytes + split.end - split.start > max_bytes:
            task_id, task_bytes = task_id + 1, 0
        task_bytes += split.end - split.start + _OPENING_BYTES
        yield task_id, split
