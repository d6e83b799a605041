import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwave.llm import jaccard_join, lookups, queries
from basketwave.llm.components import find_connected_components
from basketwave.llm.divide_skip import InvertedIndex, compute_min_overlap
from basketwave.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from basketwave.llm.shingles import hash_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_text,
    split,
    table,
)


def linked(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_join(texts, width, percent):
    """Return each document's shingle count, component id and link count by comparing all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        tokens = [word.encode().lower() for word in split(text)]
        sets[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    links = {
        a: [
            b
            for b in sets
            if a != b and 2 * len(sets[a]) >= len(sets[b]) >= len(sets[a]) / 2
        ]
        for a in sets
    }
    links = {
        a: [b for b in candidates if linked(sets[a], sets[b], percent)]
        for a, candidates in links.items()
    }
    component_ids = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += links[doc_id]
    return {
        doc_id: (len(sets[doc_id]), component_ids[doc_id], len(links[doc_id]))
        for doc_id in sets
    }


@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"a" * 7, b" ", b"\t", b"\r", b"\x0e"]),
        max_size=60,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(parts):
    text = b"".join(parts)
    tokens = text.split()
    hashes = hash_words(text).tolist()
    assert list(map(hashes.index, hashes)) == list(map(tokens.index, tokens))


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(1, 100), st.sampled_from([0.3, 0.9]))
def test_divide_skip_matches_brute_force(seed, percent, density):
    rng = random.Random(seed)
    sets = [
        {n for n in range(30) if rng.random() < density} | {rng.randrange(60)}
        for _ in range(rng.randint(2, 400))
    ]
    index = InvertedIndex(
        [np.array(sorted(shingles), np.uint64) for shingles in sets[1:]]
    )
    n_candidates = rng.randrange(len(sets))
    matches = index.similar(np.array(sorted(sets[0]), np.uint64), percent, n_candidates)
    assert matches.tolist() == [
        i
        for i, shingles in enumerate(sets[1:][:n_candidates])
        if linked(sets[0], shingles, percent)
    ]


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((5000, n) for n in range(100, 1100)), (7000, 7000)]
    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 1100), 5000], 100
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(4, 85, 150_000), (4, 85, 1500), (5, 80, 1)],
)
def test_jaccard_join_matches_brute_force(spark, width, percent, block_shingles):
    rng = random.Random(0)
    base_words = generate_text("story", 400).split()
    shared_prefix = generate_text("shared", 70)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 0, 500),
    ]
    texts += [" ".join(base_words[:size]) for size in (19, 20, 23, 24)]
    texts += [" ".join(base_words[i : i + 100]) for i in range(100, 220, 6)]
    texts += [
        apply_random_edits(generate_text("hot", 150), n, n % 5) for n in range(120)
    ]
    texts += [f"{shared_prefix} {generate_text(n, n % 30)}" for n in range(60)]
    texts += [
        apply_random_edits(generate_text(n // 2, 90), n, n % 4) for n in range(80)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = table(spark, texts.items())
    expected = brute_force_jaccard_join(texts, width, percent)
    actual = collect_by_id(find_near_duplicates(docs, width, percent, block_shingles))
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    without_link_counts = collect_by_id(
        find_near_duplicates(docs, width, percent, block_shingles, count_links=False)
    )
    assert {doc_id: row[1:3] for doc_id, row in without_link_counts.items()} == {
        n: row[:2] for n, row in expected.items()
    }


def test_sets_are_routed_only_to_blocks_sharing_a_prefix_shingle(spark):
    rng = random.Random(0)
    sets = [
        (n, rng.randrange(30), rng.randrange(4), rng.sample(range(n + 3), n % 3))
        for n in range(300)
    ]
    assignments_df = spark.createDataFrame(
        sets, "node long, block int, party int, prefix array<long>"
    )
    # At a 1% threshold, all sets of this size pass the length and positional filters.
    assignments_df = assignments_df.selectExpr("*", "3L AS size")
    postings = [
        (shingle, node, block, group)
        for node, block, group, prefix in sets
        for shingle in prefix
    ]
    candidate_routes, neighbor_routes = set(), set()
    for shingle, node, block, group in postings:
        other_blocks = [
            (target, other_group)
            for other_shingle, _, target, other_group in postings
            if other_shingle == shingle and target != block
        ]
        candidate_routes |= {
            (target, node)
            for target, other_group in other_blocks
            if other_group < group
        }
        neighbor_routes |= {
            (target, node)
            for target in sorted(
                target for target, _ in other_blocks if target < block
            )[-1:]
        }
    assert sorted(
        jaccard_join._route_to_candidate_blocks(assignments_df, 1).collect()
    ) == sorted(candidate_routes)
    assert sorted(
        jaccard_join._route_to_neighbor_blocks(assignments_df, 1).collect()
    ) == sorted(neighbor_routes)


@pytest.mark.parametrize("percent", [60, 85])
def test_candidate_routing_applies_positional_filter(spark, percent):
    rng = random.Random(percent)
    sets = [sorted(rng.sample(range(24), rng.randint(8, 23))) for _ in range(120)]
    rows = [
        (
            n,
            n,
            n,
            len(shingles),
            shingles[: len(shingles) - compute_min_overlap(len(shingles), percent) + 1],
        )
        for n, shingles in enumerate(sets)
    ]
    assignments_df = spark.createDataFrame(
        rows, "node long, block int, party int, size long, prefix array<long>"
    )
    candidates, links = set(), set()
    for (target, left), (node, right) in combinations(enumerate(sets), 2):
        first_common = min(set(left) & set(right), default=24)
        max_overlap = min(
            sum(shingle >= first_common for shingle in shingles)
            for shingles in (left, right)
        )
        if 100 * max_overlap >= percent * (len(left) + len(right) - max_overlap):
            candidates.add((target, node))
        if linked(set(left), set(right), percent):
            links.add((target, node))
    assert (
        set()
        < links
        < candidates
        == set(
            map(
                tuple,
                jaccard_join._route_to_candidate_blocks(
                    assignments_df, percent
                ).collect(),
            )
        )
    )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of cross-block probes (sets routed to a block other than their own) per search."""
    original_search, counts = jaccard_join._search, []

    def counting_search(sets_df, indexed_df, probes_df, join):
        counts.append(probes_df.count())
        return original_search(sets_df, indexed_df, probes_df, join)

    monkeypatch.setattr(jaccard_join, "_search", counting_search)
    return counts


@pytest.mark.parametrize("copies", [4000, 16_000])
def test_standard_job_bounds_probes_per_near_duplicate(spark, tmp_path, visits, copies):
    table(
        spark, [(n, f"{generate_text(0, 100)} {n}") for n in range(copies)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    component_sizes_df = (
        queries.near_duplicate_components(spark, str(tmp_path))
        .groupBy("component_id")
        .count()
    )
    assert component_sizes_df.collect() == [(0, copies)] and sum(visits) < 2 * copies


def test_large_near_duplicate_cluster_is_connected_with_linear_probe_count(
    spark, visits
):
    rows = [(n, f"{generate_text(0, 100)} {n}") for n in range(3000)] + [
        (5000, f"{generate_text(0, 100)} {generate_text(1, 25)}")
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows), block_shingles=9000)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 5000]
    assert sum(visits) < 2 * len(rows)


def test_texts_just_below_threshold_do_not_probe_other_blocks(spark, visits):
    # Every pair shares 97 of 117 shingles, a Jaccard similarity of 83%.
    rows = [
        (n, f"{generate_text(0, 100)} {n} {generate_text(f'own {n}', 9)}")
        for n in range(3000)
    ]
    result_df = find_near_duplicates(
        table(spark, rows), 4, 85, block_shingles=9000, count_links=False
    )
    assert result_df.filter("kept").count() == len(rows) and sum(visits) == 0


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_keeps_one_row_per_component_with_duplicate_and_null_ids(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", broadcast_keys)
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, apply_random_edits(text_a, 1, 1)),
        (None, text_c),
        (5, apply_random_edits(text_b, 2, 1)),
        (6, None),
        (7, None),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(1, text_a), (1, text_b), (None, text_c), (6, None), (7, None)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_handles_input_without_candidate_pairs(spark, rows):
    actual = sorted(
        row[:3] for row in find_near_duplicates(table(spark, rows)).collect()
    )
    assert actual == [(n, n - 1, n) for n, _ in rows]
