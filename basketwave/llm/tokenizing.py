"""Batch tokenization with a per-worker cache that avoids re-encoding repeated words."""

import os
from array import array
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_IDS = 8 * _MAX_CACHED_WORDS
_PROBE_TEXT = (
    "A probe, it's 12.5 words.  Two  spaces,\nnew line.\n\n Déjà vu, 東京 ...\t(end). "
)


def _build_byte_mask(*ranges: tuple[int, int]) -> np.ndarray:
    return np.array(
        [any(low <= byte <= high for low, high in ranges) for byte in range(256)]
    )


_IS_LETTER = _build_byte_mask((0x41, 0x5A), (0x61, 0x7A))
_IS_VISIBLE = _build_byte_mask((0x21, 0x7E))
# UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = _build_byte_mask((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). All executors must be able to read it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split where byte-level pre-tokenizers always split, and the segments are looked up in a
    bounded cache. If splitting changes the ids of a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Maps each cached segment to its index in `_bounds`, which holds byte offsets into the flat `_ids` array.
        self._numbers: dict[str, int] = {}
        self._ids = array("I")
        self._bounds = array("q", [0])
        self._by_word = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]), 0)
        self._by_word = (
            probe_ids[:-1].tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flat token ids and the per-text offsets."""
        data, text_offsets = _get_bytes_and_offsets(texts.cast(pa.large_binary()))
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        # A split before a text's last byte must not depend on the first byte of the next text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(segment_offsets) - 1,
            [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        packed_ids, packed_offsets = _get_bytes_and_offsets(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        id_offsets = (
            packed_offsets[np.searchsorted(segment_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            packed_ids.view(TOKEN_ID_DTYPE), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _look_up(self, distinct_segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes, encoding and caching any cache misses."""
        self._make_room()
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._numbers.get, segments, repeat(-1)), np.int64, len(segments)
        )
        misses = segments[indices < 0].tolist()
        new_indices = range(
            len(self._numbers), len(self._numbers) + (indices < 0).sum()
        )
        # Update the cache only after all misses are encoded, since a failed task's worker is reused by the next task.
        new_ids, new_offsets = array("I"), array("q")
        for start in range(0, len(misses), 256):
            for encoding in self._tokenizer.encode_batch_fast(
                misses[start : start + 256], add_special_tokens=False
            ):
                new_ids.fromlist(encoding.ids)
                new_offsets.append(
                    self._bounds[-1] + len(new_ids) * TOKEN_ID_DTYPE.itemsize
                )
        self._ids += new_ids
        self._bounds += new_offsets
        self._numbers.update(zip(misses, new_indices))
        indices[indices < 0] = new_indices
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._numbers), buffers
        ).take(indices)

    def _make_room(self) -> None:
        """Evict entries until the cache fits its limits, newest first because common words tend to be cached early."""
        while (
            len(self._numbers) > _MAX_CACHED_WORDS
            or self._bounds[-1] > _MAX_CACHED_IDS * TOKEN_ID_DTYPE.itemsize
        ):
            self._numbers.popitem()
            self._bounds.pop()
        del self._ids[self._bounds[-1] // TOKEN_ID_DTYPE.itemsize :]


@lru_cache(maxsize=1)
def get_encoder(path: str) -> Encoder:
    """Return this worker's encoder, so its cache is reused across tasks."""
    return Encoder(path)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a large binary array's bytes, and the offsets of its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark split points: a space next to a visible character, a newline after one, or a comma or period after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    inner_bytes = data[1:-1]
    spaces = np.flatnonzero(inner_bytes == ord(" "))
    is_boundary[spaces + 1] = (
        _IS_VISIBLE[data[spaces]] | _IS_VISIBLE_LEAD_BYTE[data[spaces + 2]]
    )
    newlines = np.flatnonzero(inner_bytes == ord("\n"))
    is_boundary[newlines + 1] = _IS_VISIBLE[data[newlines]]
    punctuation = np.flatnonzero((inner_bytes == ord(".")) | (inner_bytes == ord(",")))
    is_boundary[punctuation + 1] = _IS_LETTER[data[punctuation]]
    return is_boundary
