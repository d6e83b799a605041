"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A match for a set must appear in at least T of the posting lists of its shingles, which DivideSkip
checks by merging the short lists and probing the long ones. Spark distributes these searches:

1. Identical sets are deduplicated into one equivalence class, however many documents have them.
2. A set that shares fewer than T shingles with the rest of the corpus is pruned.
3. The remaining sets are partitioned into blocks of bounded size, with likely matches co-located.
4. A set probes its own block, and each earlier block with which it shares one of its rarest
   shingles. The prefix filter (Chaudhuri, Ganti and Kaushik, 2006) guarantees that no match is missed.
   A probe is skipped if too few shingles follow the shared one, in the set or in the block's sets, for
   their sizes (the length and position filters of Xiao, Wang, Lin and Yu, 2008).
5. A block counts all links, but emits only the edges that connect previously separate components.

Shingles are compared by 64-bit fingerprints. Counting links in a cluster of distinct but mutually
similar texts is quadratic in its size; the searches are spread over its blocks, and the pairs are
never materialized. When only components are needed, such a cluster is connected in linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from basketwave.llm import words
from basketwave.llm.components import find_connected_components
from basketwave.llm.divide_skip import InvertedIndex, compute_min_overlap
from basketwave.llm.lookups import salted_left_join, filter_by_keys, filter_by_verdicts
from basketwave.llm.ordering import get_shuffle_partitions, with_exclusive_prefix_sum
from basketwave.llm.shingles import hash_to_32_bits, build_shingle_set
from basketwave.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_rows,
    pack_by_destination,
    find_run_starts,
    unpack_arrays,
)
from basketwave.operators.joins import disable_broadcast
from basketwave.sources.folders import materialize

_SHINGLES_PER_TASK = 2_000_000
# Fixed cost per set, in shingles, charged against block capacity so that the number of sets per block is bounded too.
_SET_OVERHEAD = 200
_AS_HOST = {"block": "host", "size": "host_size", "reach": "host_reach"}


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = 150_000,
    count_links: bool = True,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, n_links, kept and text_hash for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``
    percent, inclusive. ``n_links`` counts a document's matches, including exact duplicates, and is omitted
    when ``count_links`` is false. ``component_id`` is the smallest id in the connected component, nulls
    last, and one row per component is kept.

    Only A to Z are lowercased, and texts are never truncated. A text with too few words forms a single
    shingle; a null text or one without words has no shingles and matches nothing. Repeated rows are treated
    like any other duplicates. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle must have a word"
        )
    join = _JaccardJoin(shingle_words, percent)
    texts = docs.select(
        words.doc_id(), words.text_hash(), words.text().cast("binary").alias("text")
    )
    fingerprinted = map_rows(
        texts,
        join.describe,
        "doc_id long, text_hash long, n_shingles long, node binary",
    )
    # Null ids sort last, and the row id breaks ties between repeated rows.
    rank = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        "text_hash",
        F.monotonically_increasing_id().alias("row"),
    )
    members = materialize(fingerprinted.withColumn("rank", rank), "shingle-sets")
    class_aggs = (
        F.min("rank").alias("first"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("size"),
    )
    classes = materialize(
        members.filter("n_shingles > 0").groupBy("node").agg(*class_aggs), "set-classes"
    )

    sets = _select_candidate_sets(texts, members, classes, join)
    blocked_sets = _assign_blocks(sets, join, block_shingles)
    if count_links:
        edges = _search(
            sets,
            blocked_sets,
            _route_to_candidate_blocks(
                blocked_sets.withColumn("party", F.col("block")), percent
            ),
            join,
        )
    else:
        edges = _search_for_components(sets, blocked_sets, join, block_shingles)
    roots = find_connected_components(edges.select("node", "other"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    with_roots = classes.join(disable_broadcast(roots), "node", "left").join(
        disable_broadcast(link_counts), "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    with_roots = materialize(
        with_roots.select(
            "node", "first", n_links, F.coalesce("root", "node").alias("root")
        ),
        "set-roots",
    )
    with_leaders = salted_left_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
        "node",
    )

    leader = F.coalesce("leader", "rank")
    result = salted_left_join(
        members, with_leaders.select("node", "n_links", "leader"), ["node"], "rank"
    ).select(
        "doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (leader["row"] == F.col("rank.row")).alias("kept"),
        "text_hash",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per component that ``find_near_duplicates`` finds with the same ``options``."""
    verdicts = find_near_duplicates(docs, count_links=False, **options).select(
        "doc_id", "text_hash", "kept"
    )
    return filter_by_verdicts(docs, materialize(verdicts, "verdicts"))


@dataclass(frozen=True)
class _JaccardJoin:
    """The executor-side steps of the join that read document text."""

    shingle_words: int
    percent: int

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        return [
            build_shingle_set(text, self.shingle_words) for text in texts.to_pylist()
        ]

    def describe(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = build_shingle_set(text, self.shingle_words)
            yield doc_id, text_hash, len(shingles), xxh3_128_digest(shingles.tobytes())

    def post(self, batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[Columns]:
        """Emit postings by partition, at most two per shingle per batch, since two are enough to show it is shared."""
        for batch in batches:
            sets = self.sets(batch["text"])
            shingles = np.concatenate(sets)
            owners = np.repeat(
                batch["owner"].to_numpy(), [len(shingle_set) for shingle_set in sets]
            )
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            emit_mask = np.ones(len(order), bool)
            emit_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            # Collisions between truncated fingerprints can only make a shingle look shared, so no link is lost.
            yield pack_by_destination(
                (shingles[emit_mask] >> 32) % parts,
                shingles[emit_mask].astype(np.uint32),
                owners[emit_mask],
            )

    def ask_lengths(self, group: pa.Table, parts: int) -> Columns:
        shingles, counts = _totals(np.concatenate(self.sets(group["text"])))
        source_partition = np.full(len(shingles), group["part"][0].as_py(), np.int32)
        return pack_by_destination(
            (shingles >> 32) % parts,
            shingles,
            counts.astype(np.uint32),
            source_partition,
        )

    def prefixes(self, group: pa.Table, frequency_table: pa.Table) -> Columns:
        """Return each set's prefix (its rarest shingles that also occur in other sets) and a sort key."""
        shared_shingles, shared_frequencies = _totals(
            unpack_arrays(frequency_table["shingles"], np.uint64),
            unpack_arrays(frequency_table["lengths"], np.int64),
        )
        sort_keys, prefixes = [], []
        for shingles in self.sets(group["text"]):
            positions = np.searchsorted(shared_shingles, shingles)
            shared_indices = np.flatnonzero(
                np.searchsorted(shared_shingles, shingles, "right") > positions
            )
            frequencies = np.ones(len(shingles), np.int64)
            frequencies[shared_indices] = shared_frequencies[positions[shared_indices]]
            order = np.argsort(frequencies, kind="stable")
            rarest = order[
                : len(order) - compute_min_overlap(len(order), self.percent) + 1
            ]
            prefixes.append(shingles[rarest[frequencies[rarest] > 1]].view(np.int64))
            # Near duplicates agree on their minimum shingle far more often once unusually rare shingles are excluded.
            sort_keys.append(
                shingles[2 * frequencies > frequencies[order[len(order) // 2]]]
                .view(np.int64)
                .min()
            )
        return group["node"], group["size"], sort_keys, prefixes

    def search(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Search rows sorted by block, indexed sets first. Probes are streamed, so only one block is held in memory."""
        for _, block_rows in groupby(rows, itemgetter(0)):
            for is_probe, entries in groupby(block_rows, itemgetter(1)):
                entries = (
                    (node, copies, build_shingle_set(text, self.shingle_words))
                    for _, _, node, copies, text in entries
                )
                if not is_probe:
                    block_index = _BlockIndex(list(entries), self.percent)
                    continue
                for entry in entries:
                    yield from block_index.visit(*entry)
            yield from block_index.residents()


class _BlockIndex:
    """An inverted index over one block's sets (``residents``), with their running link counts and component labels."""

    def __init__(
        self, residents: list[tuple[bytes, int, np.ndarray]], percent: int
    ) -> None:
        self._nodes, copies, sets = zip(*residents)
        self._copies = np.array(copies)
        self._percent = percent
        self._index = InvertedIndex(sets)
        self._links = np.zeros(len(sets), np.int64)
        self._labels = np.arange(len(sets))
        for position, shingles in enumerate(sets):
            self._links[position], matched_labels = self._link(
                shingles, copies[position], among=position
            )
            self._labels[position] = min(matched_labels, default=position)

    def visit(self, node: bytes, copies: int, shingles: np.ndarray) -> Iterator[tuple]:
        link_count, matched_labels = self._link(
            shingles, copies, among=len(self._nodes)
        )
        for label in matched_labels:
            yield node, self._nodes[label], (
                link_count if label == matched_labels[0] else 0
            )

    def residents(self) -> Iterator[tuple]:
        for position in np.flatnonzero(self._links):
            yield self._nodes[position], self._nodes[self._labels[position]], int(
                self._links[position]
            )

    def _link(
        self, shingles: np.ndarray, copies: int, among: int
    ) -> tuple[int, list[int]]:
        """Link a set to its matches in this block; return the matching document count and the component labels merged."""
        matches = self._index.similar(shingles, self._percent, among)
        self._links[matches] += copies
        matched_labels = sorted(set(self._labels[matches].tolist()))
        if len(matched_labels) > 1:
            self._labels[np.isin(self._labels, matched_labels)] = matched_labels[0]
        return int(self._copies[matches].sum()), matched_labels


def _select_candidate_sets(
    texts: DataFrame, members: DataFrame, classes: DataFrame, join: _JaccardJoin
) -> DataFrame:
    """Return node, copies, size and one text for each class that shares enough shingles with the rest of the corpus."""
    owner = F.coalesce("doc_id", F.lit(0)).alias("owner")
    parts = _compute_num_partitions(members, "n_shingles")

    def count_unshared(postings: pa.Table) -> Columns:
        shingles = unpack_arrays(postings["shingles"], np.uint32)
        order = np.argsort(shingles)
        starts = find_run_starts(shingles[order])
        singleton_indices = order[starts[np.diff(starts, append=len(order)) == 1]]
        owners, counts = _totals(
            unpack_arrays(postings["owners"], np.int64)[singleton_indices]
        )
        return pack_by_destination(
            hash_to_32_bits(owners) % parts, owners, counts.astype(np.uint32)
        )

    def sum_counts(counts: pa.Table) -> Columns:
        return _totals(
            unpack_arrays(counts["owners"], np.int64),
            unpack_arrays(counts["counts"], np.uint32),
        )

    schema = "part int, shingles binary, owners binary"
    postings = map_batches(
        texts.select(owner, "text"), lambda batches: join.post(batches, parts), schema
    )
    counts = map_groups(
        _group_by_partition(postings, parts),
        count_unshared,
        "part int, owners binary, counts binary",
    )
    unshared_counts = map_groups(
        _group_by_partition(counts, parts), sum_counts, "owner long, unshared long"
    )

    # Rows with the same owner id have their counts combined, so none of them can be pruned.
    owner_stats = members.groupBy(owner).agg(
        F.count("*").alias("rows"), F.max(F.struct("node", "n_shingles")).alias("it")
    )
    prune_condition = f"rows = 1 AND 100 * (it.n_shingles - unshared) < {join.percent} * it.n_shingles"
    pruned_nodes = (
        owner_stats.join(disable_broadcast(unshared_counts), "owner")
        .filter(prune_condition)
        .select("it.node")
    )
    candidates = classes.join(disable_broadcast(pruned_nodes), "node", "left_anti")
    candidates = materialize(
        candidates.select("first.doc_id", "first.text_hash", "node", "copies", "size"),
        "open-classes",
    )

    key_columns = ["doc_id", "text_hash"]
    candidate_texts = filter_by_keys(
        texts,
        [F.col(name) for name in key_columns],
        candidates.select(*key_columns),
        "left_semi",
    )
    key = F.struct(*key_columns).alias("key")
    deduplicated = candidate_texts.select(key, "text").dropDuplicates(["key"])
    sets = deduplicated.join(
        disable_broadcast(candidates.select(key, "node", "copies", "size")), "key"
    ).drop("key")
    return materialize(sets, "open-sets", "zstd")


def _search(
    sets: DataFrame, residents: DataFrame, visits: DataFrame, join: _JaccardJoin
) -> DataFrame:
    """Return (node, other, links) rows: spanning edges of the matches, with partial link counts for each node."""
    index_rows = residents.selectExpr("block", "false AS visiting", "node")
    entries = index_rows.union(visits.selectExpr("block", "true", "node")).join(
        disable_broadcast(sets), "node"
    )
    partitioned = entries.select(*index_rows.columns, "copies", "text").repartitionById(
        get_shuffle_partitions(sets), "block"
    )
    edges = map_rows(
        partitioned.sortWithinPartitions(*index_rows.columns),
        join.search,
        "node binary, other binary, links long",
    )
    return materialize(edges, "set-links")


def _search_for_components(
    sets: DataFrame, blocked_sets: DataFrame, join: _JaccardJoin, block_shingles: int
) -> DataFrame:
    """Search neighbouring blocks first, so that the full search can skip probes within the large components found."""
    neighbor_edges = _search(
        sets, blocked_sets, _route_to_neighbor_blocks(blocked_sets, join.percent), join
    )
    roots = find_connected_components(neighbor_edges.select("node", "other"))

    with_roots = blocked_sets.join(disable_broadcast(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_flags = with_roots.groupBy("root").agg(
        (F.sum("space") > block_shingles).alias("large")
    )
    # Large components sort first, so that other sets probe them rather than the reverse.
    group_key_sql = (
        "struct(if(large, -1, block) AS block, if(large, root, NULL) AS root) AS party"
    )
    keyed_sets = salted_left_join(
        with_roots, component_flags.filter("large"), ["root"], "node"
    ).selectExpr(*blocked_sets.columns, group_key_sql)
    visits = materialize(_route_to_candidate_blocks(keyed_sets, join.percent), "visits")
    host_sets = blocked_sets.join(
        disable_broadcast(visits.select("block").distinct()), "block"
    )
    return roots.selectExpr("node", "root AS other", "0L AS links").union(
        _search(sets, host_sets, visits, join)
    )


def _route_to_neighbor_blocks(blocked_sets: DataFrame, percent: int) -> DataFrame:
    """Route each set to the closest earlier block containing each of its prefix shingles, subject to the length filter.

    The window sorts only one narrow row per block, so the segments of a long posting list stay spread across tasks.
    """
    prefix_index = _build_prefix_index(blocked_sets, percent)
    segment_keys = ["shingle", "block"]
    shingle_window = Window.partitionBy("shingle").orderBy("block")
    lag_columns = (
        F.lag(name).over(shingle_window).alias(host_name)
        for name, host_name in _AS_HOST.items()
    )
    return _get_distinct_probes(
        prefix_index.join(
            disable_broadcast(prefix_index.select(*segment_keys, *lag_columns)),
            segment_keys,
        )
    )


def _route_to_candidate_blocks(blocked_sets: DataFrame, percent: int) -> DataFrame:
    """Route each set to the blocks where an earlier ``party`` has one of its prefix shingles, subject to the length filter.

    Posting list segments are salted by block, and a host block is replicated only to the salts that need it.
    A segment that fails the length filter against its whole list is not joined to any host.
    """
    prefix_index = _build_prefix_index(blocked_sets, percent, "party")
    salted_keys = ["shingle", "salt"]
    hosts = prefix_index.drop("sets").withColumnsRenamed(
        {**_AS_HOST, "party": "host_party"}
    )
    salted = prefix_index.withColumn(
        "salt", F.col("block") % get_shuffle_partitions(blocked_sets)
    )
    salt_stats = salted.groupBy(*salted_keys).agg(
        F.min("party").alias("first"),
        F.max("party").alias("last"),
        *_length_filter_aggs(),
    )
    list_aggs = {
        "first": F.min("first"),
        "list_size": F.min("size"),
        "list_reach": F.max("reach"),
    }
    salt_stats = salt_stats.withColumns(
        {
            name: agg.over(Window.partitionBy("shingle"))
            for name, agg in list_aggs.items()
        }
    )
    active_salts = materialize(
        salt_stats.filter("first < last").filter(_length_filter_sql("list")), "callers"
    )
    probe_segments = (
        salted.join(disable_broadcast(active_salts.drop("size", "reach")), salted_keys)
        .filter("party > first")
        .filter(_length_filter_sql("list"))
    )
    salted_hosts = (
        hosts.join(disable_broadcast(active_salts), "shingle")
        .filter("host_party < last")
        .filter(_length_filter_sql("host"))
    )
    return _get_distinct_probes(
        probe_segments.join(
            disable_broadcast(salted_hosts.select(*hosts.columns, "salt")), salted_keys
        ).filter("host_party < party")
    )


def _build_prefix_index(
    blocked_sets: DataFrame, percent: int, *extra_keys: str
) -> DataFrame:
    """Build the posting lists of the prefix shingles, split into segments no larger than a block.

    If a shingle is the first that two sets share, their overlap is limited to the shingles from that one on.
    A posting's ``reach`` is the size of the largest set for which that overlap would meet the threshold.
    """
    postings = blocked_sets.selectExpr(
        "posexplode(reverse(prefix)) AS (spare, shingle)",
        "block",
        "node",
        "size",
        *extra_keys,
    )
    # From its last prefix shingle on, a set has only its minimum required overlap remaining.
    remaining_sql = f"({percent} * size + 99) DIV 100 + spare"
    postings = postings.withColumn(
        "reach", F.expr(f"{100 + percent} * ({remaining_sql}) DIV {percent} - size")
    )
    sets = F.collect_list(F.struct("node", "size", "reach")).alias("sets")
    return postings.groupBy("shingle", "block", *extra_keys).agg(
        sets, *_length_filter_aggs()
    )


def _length_filter_aggs() -> list[Column]:
    """Return size and reach aggregates that pass the length filter whenever any posting in the group would."""
    return [F.min("size").alias("size"), F.max("reach").alias("reach")]


def _length_filter_sql(column_prefix: str) -> str:
    return f"size <= {column_prefix}_reach AND {column_prefix}_size <= reach"


def _get_distinct_probes(candidate_pairs: DataFrame) -> DataFrame:
    segments = candidate_pairs.filter("host != block").filter(
        _length_filter_sql("host")
    )
    sets = segments.selectExpr(*_AS_HOST.values(), "inline(sets)").filter(
        _length_filter_sql("host")
    )
    return sets.selectExpr("host AS block", "node").distinct()


def _assign_blocks(
    sets: DataFrame, join: _JaccardJoin, block_shingles: int
) -> DataFrame:
    """Return each set's node, block, space used, size and prefix. All prefixes use one global order, rarest shingle first."""
    parts = _compute_num_partitions(sets, "size")
    groups = _group_by_partition(
        sets.select(
            F.pmod(F.hash("node"), F.lit(parts)).alias("part"), "node", "size", "text"
        ),
        parts,
    )

    def compute_frequencies(partial_counts: pa.Table) -> Columns:
        shingles = unpack_arrays(partial_counts["shingles"], np.uint64)
        _, inverse = np.unique(shingles, return_inverse=True)
        frequencies = np.bincount(
            inverse, unpack_arrays(partial_counts["counts"], np.uint32)
        ).astype(np.int64)[inverse]
        is_shared = frequencies > 1
        return pack_by_destination(
            unpack_arrays(partial_counts["senders"], np.int32)[is_shared],
            shingles[is_shared],
            frequencies[is_shared],
        )

    schema = "part int, shingles binary, counts binary, senders binary"
    partial_counts = map_groups(
        groups, lambda group: join.ask_lengths(group, parts), schema
    )
    shingle_frequencies = map_groups(
        _group_by_partition(partial_counts, parts),
        compute_frequencies,
        "part int, shingles binary, lengths binary",
    )
    schema = "node binary, size long, place long, prefix array<long>"
    prefixes = map_groups(
        groups,
        join.prefixes,
        schema,
        beside=_group_by_partition(shingle_frequencies, parts),
    )
    # Salt the low bits so that range partitioning can split sets with the same sort key.
    sort_key = F.shiftleft(F.shiftright("place", 20), 20) + F.pmod(
        F.xxhash64("node"), F.lit(1 << 20)
    )
    prefixes = materialize(
        prefixes.withColumns(
            {"place": sort_key, "space": F.col("size") + _SET_OVERHEAD}
        ),
        "prefixes",
    )
    with_offsets = with_exclusive_prefix_sum(
        prefixes, "before", F.col("space"), ["place", "node"]
    )
    block_sql = f"int(before div {block_shingles}) AS block"
    return materialize(
        with_offsets.selectExpr("node", block_sql, "space", "size", "prefix"), "blocks"
    )


def _compute_num_partitions(df: DataFrame, size_column: str) -> int:
    """Return enough partitions for each one's shingles to fit in a task's memory."""
    return max(
        get_shuffle_partitions(df),
        (df.agg(F.sum(size_column)).first()[0] or 0) // _SHINGLES_PER_TASK + 1,
    )


def _group_by_partition(df: DataFrame, parts: int) -> GroupedData:
    return df.repartitionById(parts, "part").groupBy("part")


def _totals(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys with their summed weights, or their counts if no weights are given."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(inverse, weights).astype(np.int64)
