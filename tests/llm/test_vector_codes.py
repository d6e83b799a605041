import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwave.llm import lookups, queries
from basketwave.llm.dual_tree import KdTree, assign
from basketwave.llm.vector_codes import (
    encode_vectors,
    train_codebooks,
    with_label_errors,
)
from tests.llm.corpus import collect_by_id, data_folder, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd(rows, n_subspaces, n_centroids, n_iterations):
    """Run brute-force Lloyd's algorithm and return the codebooks and (id, label, code, error, label error) rows."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subvectors = np.array(
        [[math.floor(256 * x) for x in row[1]] for row in rows]
    ).reshape(len(rows), n_subspaces, -1)
    codebooks, codes, errors = [], [], 0
    for points in subvectors.transpose(1, 0, 2):
        codebook = points[:n_centroids].copy()
        for _ in range(n_iterations):
            nearest = distances(points, codebook).argmin(axis=1)
            for index in set(nearest):
                codebook[index] = (
                    points[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codebooks.append(codebook)
        codes.append(distances(points, codebook).argmin(axis=1).tolist())
        errors += distances(points, codebook).min(axis=1)
    label_errors = Counter()
    for row, error in zip(rows, errors):
        label_errors[row[2]] += error
    encoded = zip(rows, zip(*codes), errors)
    return np.array(codebooks), [
        (row[0], row[2], bytes(code), error, label_errors[row[2]])
        for row, code, error in encoded
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 1 << 30),
    st.integers(1, 300),
    st.integers(1, 70),
    st.integers(1, 5),
    st.integers(1, 12),
)
def test_dual_tree_matches_brute_force_with_ties(
    seed, n_points, n_centroids, n_dims, leaf_size
):
    rng = np.random.default_rng(seed)
    spread = rng.choice([1, 3, 100, 1 << 28])
    points, centroids = (
        rng.integers(-spread, spread + 1, (n, n_dims)) for n in (n_points, n_centroids)
    )
    actual = assign(KdTree(points.T, leaf_size), KdTree(centroids.T, 1))
    nearest = distances(points, centroids).argmin(axis=1)
    assert actual.nearest.tolist() == nearest.tolist()
    assert (
        actual.counts.tolist() == np.bincount(nearest, minlength=n_centroids).tolist()
    )
    assert actual.sums.tolist() == [
        points[nearest == index].sum(axis=0).tolist() for index in range(n_centroids)
    ]


def test_pruning_skips_most_distance_computations_and_all_for_duplicates():
    rng = np.random.default_rng(0)
    points = rng.normal(0, 32, (4, 10_000)).astype(np.int64)
    centroid_tree = KdTree(points[:, :64], 1)
    assert assign(KdTree(points, 16), centroid_tree).measured < 0.15 * 10_000 * 64
    assert (
        assign(
            KdTree(np.repeat(points[:, 100:101], 10_000, axis=1), 16), centroid_tree
        ).measured
        == 0
    )


def test_compressed_vectors_query_matches_reference_lloyd(spark):
    codebooks, expected = reference_lloyd(
        queries.read_embeddings(spark, data_folder()).collect(), 16, 64, 2
    )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    actual = sorted(
        map(tuple, queries.compressed_vectors(spark, data_folder()).collect())
    )
    assert actual == [
        (vec_id, code.hex(), error, total, digest)
        for vec_id, _, code, error, total in expected
    ]


@pytest.mark.parametrize("entries, broadcast_limit", [(5, 0), (200, 1000)])
def test_matches_reference_with_invalid_vectors_ties_and_duplicates(
    spark, monkeypatch, entries, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", broadcast_limit)
    rng = np.random.default_rng(1)
    rows = [
        (n // 2, (rng.integers(-3, 3, 6) / 300).tolist(), [None, 1, 1, 2][n % 4])
        for n in range(90)
    ]
    rows += [rows[0]] * 40 + [(None, [0.5] * 6, None), (-1, None, 1)]
    rows += [
        (-2, [0.0] * 5 + [invalid], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = table(spark, rows, SCHEMA)
    codebooks = train_codebooks(vectors, parts=3, entries=entries, rounds=3)
    expected_codebooks, expected = reference_lloyd(rows, 3, entries, 3)
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    actual = with_label_errors(
        encode_vectors(vectors, codebooks, keep=("label",))
    ).collect()
    assert Counter((*row[:2], bytes(row.code), *row[3:]) for row in actual) == Counter(
        expected
    )


def test_unencodable_vectors_are_kept_with_null_code(spark):
    valid_rows = [(n, [n / 4, -n / 4, 1.0, 0.3]) for n in range(5, 9)]
    vectors = table(
        spark,
        [
            (0, []),
            (1, [1.0, 2.0]),
            (2, [1.0] * 3),
            (3, [1e30, 0.0, 0.0, 0.0]),
            *valid_rows,
        ],
        SCHEMA,
    )
    codebooks = train_codebooks(vectors, parts=2, entries=4)
    actual = collect_by_id(encode_vectors(vectors, codebooks), "vec_id")
    assert [(actual[n].code, actual[n].error) for n in range(4)] == [(None, None)] * 4
    for vec_id, vector in valid_rows:
        assert actual[vec_id].error == 0
        assert codebooks.decode(actual[vec_id].code) == pytest.approx(
            vector, abs=1 / 512
        )


def test_label_error_is_null_only_for_overflowing_label(spark):
    overflow_rows = [(n, [4e6 * (-1) ** n] * 2, 1) for n in range(6)]
    vectors = table(
        spark, [*overflow_rows, (6, [1.0, 1.0], 2), (7, [-1.0, -1.0], 2)], SCHEMA
    )
    codes = encode_vectors(
        vectors, train_codebooks(vectors, parts=1, entries=1), keep=("label",)
    )
    actual = {
        (row.label, row.error, row.label_error)
        for row in with_label_errors(codes).collect()
    }
    assert actual == {
        (1, 2 * (256 * 4_000_000) ** 2, None),
        (2, 2 * 256**2, 4 * 256**2),
    }


def test_no_valid_vectors_yields_empty_codebooks_and_codes(spark):
    vectors = table(spark, [(1, None)], SCHEMA)
    codebooks = train_codebooks(vectors)
    assert codebooks.entries.size == 0
    assert (
        with_label_errors(encode_vectors(vectors, codebooks, keep=("label",))).count()
        == 0
    )
