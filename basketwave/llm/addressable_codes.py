"""Shard file format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into a variable number of chunks, least significant bits first. Level k holds the
k-th chunk of every id that has one, a continuation bitmap marking the ids with more chunks, and a
rank directory counting the set bits before each bitmap block. An id's index in the next level is
its rank in the bitmap, so random access to any token takes only a few small reads per level.

A file is a sequence of little-endian 64-bit words::

    magic, document count, level count, (chunk width, chunk count) per level
    doc_ids, doc_id null bitmap, token offsets of the documents
    per level: chunks (never crossing a word boundary), then bitmap and rank directory (omitted in the last level)
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketwave.llm.tokenizing import TOKEN_ID_DTYPE

MAGIC = int.from_bytes(b"DACIDS01", "little")

_WORD_DTYPE = np.dtype("<u8")
_WORDS_PER_BLOCK = 8


def compute_optimal_chunk_widths(ids: np.ndarray) -> tuple[int, ...]:
    """Compute the chunk widths that minimize the encoded size of ``ids``, using dynamic programming."""
    max_bits = max(1, int(ids.max(initial=0)).bit_length())
    id_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << shift) for shift in range(1, max_bits)),
    ]

    @cache
    def find_best_split(shift: int) -> tuple[float, tuple[int, ...]]:
        splits = [
            (id_counts[shift] * 64 / (64 // (max_bits - shift)), (max_bits - shift,))
        ]
        for width in range(1, max_bits - shift):
            size, widths = find_best_split(shift + width)
            splits.append(
                (
                    size
                    + id_counts[shift]
                    * (64 / (64 // width) + 1 + 1 / _WORDS_PER_BLOCK),
                    (width, *widths),
                )
            )
        return min(splits)

    return find_best_split(0)[1]


def write_shard(
    stream: pa.NativeFile,
    doc_ids: Sequence[int | None],
    lengths: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Write a shard to ``stream``, where ``ids`` holds the concatenated token ids of all documents."""
    widths = compute_optimal_chunk_widths(ids)
    header = [MAGIC, len(doc_ids), len(widths)]
    body = []
    for level, width in enumerate(widths, 1):
        header += [width, len(ids)]
        body.append(_pack_chunks(ids & ((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = ids >= 1 << width
            bitmap = _pack_bits(has_next_chunk)
            popcounts = np.bitwise_count(bitmap)
            body += [
                bitmap,
                (np.cumsum(popcounts, dtype=_WORD_DTYPE) - popcounts)[
                    ::_WORDS_PER_BLOCK
                ],
            ]
            ids = np.compress(has_next_chunk, ids) >> width
    doc_id_values = np.array([doc_id or 0 for doc_id in doc_ids], np.int64)
    null_bitmap = _pack_bits(np.array([doc_id is None for doc_id in doc_ids], bool))
    for section in (
        np.array(header, _WORD_DTYPE),
        doc_id_values,
        null_bitmap,
        np.append(0, np.cumsum(lengths)),
        *body,
    ):
        stream.write(section.astype(_WORD_DTYPE).tobytes())


class _LevelLayout(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class ShardReader:
    """Random-access reader for an open shard file that reads only the words each request needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, self._documents, num_levels = self._words(0, 3).tolist()
        if magic != MAGIC:
            raise ValueError("not a shard of token ids")
        self._documents_at = 3 + 2 * num_levels
        offset = (
            self._documents_at
            + 2 * self._documents
            + 1
            + _count_bitmap_words(self._documents)
        )
        self._levels = []
        for width, count in self._words(3, 2 * num_levels).reshape(-1, 2).tolist():
            bitmap_offset = offset - (-count // (64 // width))
            self._levels.append(
                _LevelLayout(
                    width,
                    offset,
                    bitmap_offset,
                    bitmap_offset + _count_bitmap_words(count),
                )
            )
            offset = self._levels[-1].directory_at - (
                -_count_bitmap_words(count) // _WORDS_PER_BLOCK
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the doc_ids in stored order and their token offsets."""
        offset = self._documents_at
        count = self._documents
        doc_ids = pa.array(
            self._words(offset, count).astype(np.int64),
            mask=self._bits(offset + count, 0, count),
        )
        return doc_ids, self._words(
            offset + count + _count_bitmap_words(count), count + 1
        ).astype(np.int64)

    def ids(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` without decoding any outside that range."""
        level = self._levels[depth]
        values = self._chunks(level, start, stop)
        if depth + 1 < len(self._levels):
            continued_indices = np.flatnonzero(self._bits(level.bitmap_at, start, stop))
            if len(continued_indices):
                rank = self._rank(level, start)
                values[continued_indices] |= (
                    self.ids(rank, rank + len(continued_indices), depth + 1)
                    << level.width
                )
        return values

    def _rank(self, level: _LevelLayout, position: int) -> int:
        block = position // (64 * _WORDS_PER_BLOCK)
        block_bits = self._bits(
            level.bitmap_at, block * 64 * _WORDS_PER_BLOCK, position
        )
        return int(self._words(level.directory_at + block, 1)[0]) + int(
            block_bits.sum()
        )

    def _chunks(self, level: _LevelLayout, start: int, stop: int) -> np.ndarray:
        chunks_per_word = 64 // level.width
        first_word, first_slot = divmod(start, chunks_per_word)
        packed = self._words(
            level.chunks_at + first_word, -(-stop // chunks_per_word) - first_word
        )
        chunks = np.empty((len(packed), chunks_per_word), TOKEN_ID_DTYPE)
        for slot in range(chunks_per_word):
            chunks[:, slot] = (packed >> slot * level.width) & ((1 << level.width) - 1)
        return chunks.ravel()[first_slot : first_slot + stop - start]

    def _bits(self, offset: int, start: int, stop: int) -> np.ndarray:
        first_word, first_bit = divmod(start, 64)
        packed = self._words(offset + first_word, -(-stop // 64) - first_word).view(
            np.uint8
        )
        return np.unpackbits(packed, bitorder="little").view(bool)[
            first_bit : first_bit + stop - start
        ]

    def _words(self, offset: int, count: int) -> np.ndarray:
        buffer = self._file.read_at(8 * count, 8 * offset)
        if len(buffer) < 8 * count:
            raise ValueError("the shard is cut short")
        return np.frombuffer(buffer, _WORD_DTYPE)


def _count_bitmap_words(num_bits: int) -> int:
    return -(-num_bits // 64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
        _WORD_DTYPE
    )


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    packed = np.zeros(-(-len(chunks) // chunks_per_word), _WORD_DTYPE)
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(_WORD_DTYPE)
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return packed
