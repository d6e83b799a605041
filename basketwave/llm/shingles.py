"""64-bit hashes of words and word n-grams (shingles)."""

import numpy as np
from xxhash import xxh3_64_intdigest

from basketwave.llm.tasks import find_run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bit masks, indexed by word length in bytes, that select the word's bytes from its first and second 8-byte chunks.
_HEAD_MASKS = np.array([(1 << 8 * min(size, 8)) - 1 for size in range(17)], np.uint64)
_TAIL_MASKS = np.array(
    [(1 << 8 * max(size - 8, 0)) - 1 for size in range(17)], np.uint64
)


def hash_to_32_bits(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to 32-bit values that are well distributed even for patterned input."""
    return values.view(np.uint64) * _HASH_MULTIPLIER >> 32


def hash_words(text: bytes) -> np.ndarray:
    """Return one hash per word, splitting on ASCII whitespace. Hashing is vectorized for short words."""
    padded = b" " + text + b" " * 16
    byte_values = np.frombuffer(padded, np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
    boundaries = (is_whitespace[1:] != is_whitespace[:-1]).nonzero()[0]
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = _mix_bits(
        (uint64_view[starts] & _HEAD_MASKS.take(sizes, mode="clip"))
        + sizes.view(np.uint64) * _HASH_MULTIPLIER
    )
    hashes = _mix_bits(
        hashes ^ uint64_view[starts + 8] & _TAIL_MASKS.take(sizes, mode="clip")
    )
    long_word_indices = (sizes >= len(_HEAD_MASKS)).nonzero()[0]
    spans = zip(starts[long_word_indices].tolist(), sizes[long_word_indices].tolist())
    hashes[long_word_indices] = np.array(
        [xxh3_64_intdigest(padded[start : start + size]) for start, size in spans],
        np.uint64,
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function in place."""
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` words."""
    num_windows = max(0, len(hashes) - width + 1)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes = _mix_bits(window_hashes) + hashes[offset : offset + num_windows]
    return window_hashes


def build_shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of the ASCII-lowercased text.

    A text with fewer than ``width`` words forms a single shingle.
    """
    hashes = hash_words(text.lower())
    shingles = np.sort(hash_windows(hashes, min(width, len(hashes))))
    return shingles[find_run_starts(shingles)]
