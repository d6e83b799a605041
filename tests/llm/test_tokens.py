"""Tests for tokenization, best-fit packing and the token store."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketwave.llm import queries
from basketwave.llm.addressable_codes import (
    ShardReader,
    compute_optimal_chunk_widths,
    write_shard,
)
from basketwave.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from basketwave.llm.token_store import TokenStore
from basketwave.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, data_folder, generate_text, table

BYTES = get_tokenizer_path(queries.STORE_VOCABULARY)
WORDS = get_tokenizer_path(queries.PACKING_VOCABULARY)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
CACHED_ENCODERS = {path: Encoder(path) for path in (BYTES, WORDS)}
TEXT_FRAGMENTS = [
    *"aZs1.,'!<\n\t\r\x1c\x85\xa0éΣ東😀̸́  　",
    " ",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(path, text):
    return [
        *REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def unpack_token_ids(content):
    return np.frombuffer(content, "<u4").tolist()


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_splitting_preserves_token_ids(path, texts):
    ids, offsets = CACHED_ENCODERS[path].encode(pa.array(["skipped", *texts])[1:], 0)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(path, text) for text in texts]


@given(st.lists(st.integers(1, 24), max_size=150))
def test_slot_plan_matches_best_fit_decreasing(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index for index, used in enumerate(expected) if used + length <= 24
        ]
        if candidates:
            expected[max(candidates, key=expected.__getitem__)] += length
        else:
            expected.append(length)
    used = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        for slot_index in range(slots.count):
            sequence = slots.first_sequence + slot_index // slots.per_sequence
            assert (
                used[sequence]
                == slots.first_offset + slot_index % slots.per_sequence * slots.length
            )
            used[sequence] += slots.length
    assert sorted(used.values()) == sorted(expected) and sorted(used) == list(
        range(len(expected))
    )


def test_slot_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**11) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packing_preserves_all_document_tokens(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(n, n % 40) for n in range(300)),
            ]
        )
    ]
    rows += [(7000, "a " * 63), (7001, "a " * 64), (None, "no id"), rows[20], rows[20]]
    packed = pack_pieces(split_into_pieces(table(spark, rows), WORDS, 64), 64)
    pieces = packed.collect()
    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, ids in (
            (doc_id, reference_token_ids(WORDS, text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(unpack_token_ids(row.ids)))
            for row in pieces
        )
        == expected
    )

    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (
            row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 64
        )
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert len(sequences) <= 1.01 * sum(row.length for row in pieces) / 64
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    } == sequences


class ByteCountingFile:
    def __init__(self, ids):
        stream = pa.BufferOutputStream()
        write_shard(stream, [1], np.array([len(ids)]), np.array(ids, np.uint32))
        self.content = stream.getvalue().to_pybytes()
        self.bytes_read = 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 2**32 - 1),
        min_size=1,
        max_size=200,
    ),
    st.data(),
)
def test_any_shard_slice_round_trips(ids, data):
    ids = ids * 9
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        ShardReader(ByteCountingFile(ids)).ids(start, stop).tolist() == ids[start:stop]
    )


def test_shard_compresses_small_ids_and_random_access_reads_few_bytes():
    ids = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000
    file = ByteCountingFile(ids)
    reader = ShardReader(file)
    assert len(compute_optimal_chunk_widths(ids)) > 1 and len(file.content) < 1.2 * len(
        ids
    )
    for position in [0, 511, 512, int(ids.argmax()), len(ids) - 1]:
        file.bytes_read = 0
        assert (
            reader.ids(position, position + 1)[0] == ids[position]
            and file.bytes_read < 600
        )
    file.content = file.content[:-8]
    with pytest.raises(ValueError, match="cut short"):
        reader.ids(0, len(ids))


def test_write_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("basketwave.llm.token_store.RANGE_BYTES", 5000)
    store = TokenStore(spark, str(tmp_path)).write(
        table(spark, [(n, generate_text(n, 20)) for n in range(800)]), BYTES
    )
    assert store.index().count() > 16
    assert [row.doc_id for row in store.documents().orderBy("start").collect()] == list(
        range(800)
    )


def test_store_returns_token_stream_in_doc_id_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 700_000, "abc", (4, 8)),
        *(generate_text(n, n % 30) for n in range(200)),
    ]
    rows = [((n * 7919) % 1009 - 500, text) for n, text in enumerate(texts)]
    rows += [(None, "last"), (2**63 - 1, "b"), (2**63 - 1, "a"), (2**63 - 1, "a")]
    docs = table(spark, rows)
    store = TokenStore(spark, str(tmp_path / "a store")).write(
        docs, BYTES, shard_tokens=500
    )

    stream, expected = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = reference_token_ids(BYTES, text)
        expected.append(
            (doc_id, len(stream), len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        stream += ids
    assert [
        tuple(row)
        for row in store.documents()
        .selectExpr("* EXCEPT (ids)", "crc32(ids)")
        .orderBy("start")
        .collect()
    ] == expected

    valid_positions = [
        0,
        len(stream) - 1,
        *(start for _, start, _, _ in expected),
        *range(5, len(stream), 50_021),
    ]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, len(stream), None]], "position long"
    )
    assert dict(store.ids_at(positions_df).collect()) == {
        pos: stream[pos] for pos in valid_positions
    }
    with pytest.raises(FileExistsError):
        store.write(docs, BYTES)


def test_query_checksums_match_reference_tokenizer(spark):
    folder = data_folder("sf0.001")
    texts = dict(
        queries.read_documents(spark, folder).select("doc_id", "text").collect()
    )
    stored = {
        row.doc_id: row.ids_crc32
        for row in queries.stored_token_ids(spark, folder).collect()
    }
    assert stored == {
        doc_id: zlib.crc32(np.array(reference_token_ids(BYTES, text), "<u4"))
        for doc_id, text in texts.items()
    }
    for row in queries.packed_pieces(spark, folder).collect():
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                reference_token_ids(WORDS, texts[row.doc_id])[row.start :][:2048], "<u4"
            )
        )


def test_no_documents(spark, tmp_path):
    docs = table(spark, [])
    assert pack_pieces(split_into_pieces(docs, WORDS)).collect() == []
    assert (
        TokenStore(spark, str(tmp_path)).write(docs, BYTES).documents().collect() == []
    )
