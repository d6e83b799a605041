"""Extract the main text of web pages by removing boilerplate repeated across a host.

A host's pages are concatenated into one stream of words and markup tokens, and a suffix array finds the
token runs shared between pages. Blocks covered by shared runs are boilerplate; unique runs are kept.
Markup handles the cases that repetition cannot: reader comments and one-off ads are unique,
while an article may be quoted or published twice.

A large host is partitioned into shards of bounded size. Page counts are summed per run and sent back to
the shards that contain the run. Only counts that cannot affect the output are pruned from this shuffle: each
shard first proposes as candidates all runs in blocks with ambiguous markup and all locally frequent runs,
which together include every run frequent in the host (Savasere, Omiecinski and Navathe, 1995). Candidates
are counted over all blocks of all pages, so the result does not depend on the sharding.
"""

import marshal
import math
from bisect import bisect
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketwave.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    PLAIN,
    Block,
    extract_blocks,
)
from basketwave.llm.lookups import fits_broadcast, salted_left_join
from basketwave.llm.ordering import get_shuffle_partitions
from basketwave.llm.shingles import hash_to_32_bits, hash_windows, hash_words
from basketwave.llm.suffix_array import count_pages_per_run
from basketwave.llm.tasks import (
    Columns,
    map_groups,
    map_rows,
    pack_by_destination,
    find_run_starts,
    unpack_arrays,
)
from basketwave.sources.folders import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_PAGE_OVERHEAD_BYTES = 256
_PAGES_PER_SHARD = 250
_BLOOM_FILTER_BITS = 1 << 20
_BLOOM_COPIES_PER_SLICE = 16
_MARKUP_TOKENS = 4
_DOMINANT_SHARE = 0.8


def extract_main_text(
    pages: DataFrame,
    min_run: int = 6,
    repeat_share: float = 0.0,
    template_share: float = 0.6,
    shard_bytes: int = 1 << 23,
) -> DataFrame:
    """Return page_id, url, text, n_chars, n_repeated_blocks and n_marked_blocks for each row of ``pages``.

    A run of at least ``min_run`` tokens is *repeated* if it occurs on at least two pages and on at least
    ``repeat_share`` of the host's pages (by default, two suffice for any host). It is *common* if it occurs on
    at least three pages and over a third of the host, and *template* if it occurs on significantly more than
    ``template_share`` of the host.

    Outside the article, mostly repeated blocks are removed. Inside it, mostly template blocks are removed,
    unless they make up nearly the whole article, which is then treated as a duplicate. In a mostly unique
    article, common blocks between unique ones are also removed, except for headings. The common threshold
    also applies to blocks with a suspect label and at the end of a container that has its own title; rarer
    repeats there are treated as quotations. ``n_repeated_blocks`` counts blocks removed only because of
    repetition, and ``n_marked_blocks`` counts those removed because of markup.

    Blocks are joined with newlines in page order, and pages are never truncated. Null, empty or textless
    html produces an empty text. Pages without a url are grouped as one host. Duplicate rows count as separate
    pages and get the same text. Other columns are ignored, and empty input produces empty output.
    """
    processor = _ShardProcessor(min_run, repeat_share, template_share)
    url = F.col("url").cast("string")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    host = F.xxhash64(
        F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _HOST_PATTERN, 1)
    )
    input_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        host.alias("host"),
        html.alias("html"),
    )

    host_bytes = F.sum(F.octet_length("html").cast("long") + _PAGE_OVERHEAD_BYTES)
    shard_count = F.greatest(
        F.ceil(host_bytes / shard_bytes), F.floor(F.count("*") / _PAGES_PER_SHARD)
    )
    hosts_df = input_df.groupBy("host").agg(
        F.count("*").alias("host_pages"), shard_count.alias("shards")
    )
    large_hosts_df = materialize(hosts_df.filter("shards > 1"), "large-hosts")
    parsed_df = map_rows(
        input_df, _parse_pages, "page_id long, url string, host long, blocks binary"
    )
    if fits_broadcast(large_hosts_df):
        joined_df = parsed_df.join(F.broadcast(large_hosts_df), "host", "left")
    else:
        joined_df = salted_left_join(
            parsed_df,
            large_hosts_df,
            ["host"],
            F.struct("page_id", "url"),
            outline=input_df,
        )
    shard_id = F.pmod(F.xxhash64("page_id", "url", "blocks"), "shards")
    shards = (
        joined_df.fillna({"shards": 1})
        .withColumn("shard", shard_id)
        .groupBy("host", "shard")
    )

    candidates_df = map_groups(
        shards, processor.ask, "host long, shards long, word long, bits long"
    )
    count_fields = "runs binary, pages binary"
    shard_counts_df = map_groups(
        shards,
        processor.count,
        f"host long, shard long, bucket long, {count_fields}",
        _build_bloom_filters(candidates_df),
    )
    totals_df = map_groups(
        shard_counts_df.groupBy("host", "bucket"),
        _merge_run_counts,
        f"host long, shard long, {count_fields}",
    )
    schema = "page_id long, url string, text string, n_repeated_blocks long, n_marked_blocks long"
    cleaned_df = map_groups(
        shards, processor.clean, schema, totals_df.groupBy("host", "shard")
    )
    return cleaned_df.select(
        *cleaned_df.columns[:3],
        F.length("text").cast("long").alias("n_chars"),
        *cleaned_df.columns[3:],
    )


def _parse_pages(rows):
    """Parse each page into blocks, compressed to reduce the size of the one large shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    for page_id, url, host, html in rows:
        yield page_id, url, host, compressor.compress(
            marshal.dumps(list(map(tuple, extract_blocks(html))), 2)
        )


def _build_bloom_filters(candidates_df: DataFrame) -> GroupedData:
    """Build a Bloom filter of each host's candidate runs and replicate it to the host's shards.

    False positives only cause extra runs to be counted. The filter of a host with more shards is
    split into more slices, and each task replicates only its own slices.
    """
    merged_df = candidates_df.groupBy("host", "shards", "word").agg(
        F.bit_or("bits").alias("bits")
    )
    sliced_df = merged_df.withColumn(
        "slice", F.col("word") % F.ceil(F.col("shards") / _BLOOM_COPIES_PER_SLICE)
    )
    repartitioned_df = sliced_df.repartition(
        get_shuffle_partitions(candidates_df), "host", "slice"
    )
    filters_df = repartitioned_df.groupBy("host", "shards", "slice").agg(
        F.collect_list(F.struct("word", "bits")).alias("sieve")
    )
    shard_id = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    return filters_df.select("host", shard_id, "sieve.word", "sieve.bits").groupBy(
        "host", "shard"
    )


def _merge_run_counts(counts: pa.Table) -> Columns:
    """Sum one bucket's page counts across shards, and route multi-page runs to the shards that contain them."""
    runs = unpack_arrays(counts["runs"], np.int64)
    runs_per_shard = [
        len(payload) // runs.itemsize for payload in counts["runs"].to_pylist()
    ]
    shard_ids = np.repeat(counts["shard"].to_numpy(), runs_per_shard)
    run_indices = np.unique(runs, return_inverse=True)[1]
    page_counts = np.bincount(
        run_indices, unpack_arrays(counts["pages"], np.uint32)
    ).astype(np.int64)[run_indices]
    target_shards, *packed = pack_by_destination(
        shard_ids[page_counts > 1], runs[page_counts > 1], page_counts[page_counts > 1]
    )
    return (
        np.full(len(target_shards), counts["host"][0].as_py()),
        target_shards,
        *packed,
    )


class _PageShard:
    """A shard of a host's pages as one token stream, with each block's words delimited by markup tokens."""

    def __init__(self, table: pa.Table) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        self.pages = [
            list(map(Block._make, marshal.loads(decompress(blocks))))
            for blocks in table["blocks"].to_pylist()
        ]
        self.host = table["host"][0].as_py()
        self.shards = table["shards"][0].as_py()
        self.host_pages = table["host_pages"][0].as_py() or len(table)
        blocks = [block for page in self.pages for block in page]
        self.tokens = hash_words(
            b" ".join(
                b"<%b <%b %b </> </>" % (b.setting, b.tag, b.text) for b in blocks
            )
        )
        self._sizes = np.array(
            [block.text.count(b" ") + 1 + _MARKUP_TOKENS for block in blocks], np.int64
        )
        self.page_of_token = np.repeat(
            np.repeat(np.arange(len(table)), list(map(len, self.pages))), self._sizes
        )

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the distinct runs and the number of pages in this shard containing each."""
        positions, page_counts = count_pages_per_run(
            self.tokens, self.page_of_token, length
        )
        return hash_windows(self.tokens, length)[positions].view(np.int64), page_counts

    def runs_in_doubt(self, length: int) -> np.ndarray:
        """Return the hashes of the runs that overlap a block with ambiguous markup."""
        ambiguous_mask = np.array(
            [
                is_ambiguous
                for page in self.pages
                for is_ambiguous in _flag_ambiguous_blocks(page)
            ],
            bool,
        )
        prefix_sums = np.append(0, np.cumsum(np.repeat(ambiguous_mask, self._sizes)))
        return hash_windows(self.tokens, length)[
            prefix_sums[length:] > prefix_sums[:-length]
        ].view(np.int64)

    def find(self, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and index into ``runs`` of each match within a page. ``runs`` must be sorted."""
        windows = hash_windows(self.tokens, length).view(np.int64)
        # Most windows are unique, so prefilter on their low bits to skip the binary search.
        prefilter = np.zeros(1 << 20, bool)
        prefilter[runs & len(prefilter) - 1] = True
        positions = np.flatnonzero(prefilter[windows & len(prefilter) - 1])
        run_indices = np.searchsorted(runs, windows[positions])
        is_match = runs.take(run_indices, mode="clip") == windows[positions]
        is_match &= (
            self.page_of_token[positions] == self.page_of_token[positions + length - 1]
        )
        return positions[is_match], run_indices[is_match]

    def covered(self, positions: np.ndarray, length: int) -> list[list[bool]]:
        """Return, for each block of each page, whether runs starting at ``positions`` cover most of its words."""
        covered_mask = np.zeros(len(self.tokens), bool)
        for offset in range(length):
            covered_mask[positions + offset] = True
        prefix_sums = np.append(0, np.cumsum(covered_mask))
        block_ends = np.cumsum(self._sizes)
        covered_words = (
            prefix_sums[block_ends - _MARKUP_TOKENS // 2]
            - prefix_sums[block_ends - self._sizes + _MARKUP_TOKENS // 2]
        )
        flags = iter(
            (covered_words >= _DOMINANT_SHARE * (self._sizes - _MARKUP_TOKENS)).tolist()
        )
        return [[next(flags) for _ in page] for page in self.pages]


@dataclass(frozen=True)
class _ShardProcessor:
    """The three passes over a shard: select candidate runs, count them, and remove boilerplate."""

    min_run: int
    repeat_share: float
    template_share: float

    def ask(self, table: pa.Table) -> Columns:
        """Return the runs whose host-wide count may matter, as the nonzero words of a Bloom filter on their low bits."""
        if table["shards"][0].as_py() == 1:
            return [], [], [], []
        shard = _PageShard(table)
        runs, page_counts = shard.runs(self.min_run)
        frequent_runs = runs[
            page_counts * shard.host_pages >= min(self._levels(shard)[1:]) * len(table)
        ]
        bloom_filter = np.zeros(_BLOOM_FILTER_BITS, bool)
        bloom_filter[
            np.append(frequent_runs, shard.runs_in_doubt(self.min_run))
            & _BLOOM_FILTER_BITS - 1
        ] = True
        bits = np.packbits(bloom_filter).view("<i8")
        word_indices = np.flatnonzero(bits)
        return (
            np.full(len(word_indices), shard.host),
            np.full(len(word_indices), shard.shards),
            word_indices,
            bits[word_indices],
        )

    def count(self, table: pa.Table, candidates: pa.Table) -> Columns:
        """Count this shard's pages per candidate run, hash-partitioned into as many buckets as there are shards."""
        if not len(table) or not len(candidates):
            return [], [], [], [], []
        shard = _PageShard(table)
        bits = np.zeros(_BLOOM_FILTER_BITS // 64, "<i8")
        bits[_flatten_list_column(candidates, "word")] = _flatten_list_column(
            candidates, "bits"
        )
        bloom_filter = np.unpackbits(bits.view(np.uint8)).view(bool)
        windows = hash_windows(shard.tokens, self.min_run).view(np.int64)
        windows = np.sort(windows[bloom_filter[windows & _BLOOM_FILTER_BITS - 1]])
        runs = windows[find_run_starts(windows)]
        positions, run_indices = shard.find(runs, self.min_run)
        run_page_keys = np.sort(
            run_indices * len(table) + shard.page_of_token[positions]
        )
        matched_indices, page_counts = np.unique(
            run_page_keys[find_run_starts(run_page_keys)] // len(table),
            return_counts=True,
        )
        buckets, *packed = pack_by_destination(
            hash_to_32_bits(runs[matched_indices]) % shard.shards,
            runs[matched_indices],
            page_counts.astype(np.uint32),
        )
        return (
            np.full(len(buckets), shard.host),
            np.full(len(buckets), table["shard"][0].as_py()),
            buckets,
            *packed,
        )

    def clean(self, table: pa.Table, totals: pa.Table) -> Columns:
        if not len(table):
            return [], [], [], [], []
        shard = _PageShard(table)
        if shard.shards == 1:
            runs, page_counts = shard.runs(self.min_run)
            runs, page_counts = runs[page_counts > 1], page_counts[page_counts > 1]
        else:
            runs, page_counts = unpack_arrays(totals["runs"], np.int64), unpack_arrays(
                totals["pages"], np.int64
            )
        order = np.argsort(runs)
        positions, run_indices = shard.find(runs[order], self.min_run)
        page_counts = page_counts[order][run_indices]
        coverage_flags = (
            shard.covered(positions[page_counts >= threshold], self.min_run)
            for threshold in self._levels(shard)
        )
        return (
            table["page_id"],
            table["url"],
            *zip(*map(_build_main_text, shard.pages, *coverage_flags)),
        )

    def _levels(self, shard: _PageShard) -> tuple[int, int, int]:
        """Return the page count thresholds for repeated, common and template runs.

        A common run is too frequent to be a quotation. The template threshold includes a margin of two standard errors.
        """
        num_pages = shard.host_pages
        template_threshold = math.ceil(
            self.template_share * num_pages + math.sqrt(num_pages)
        )
        return (
            max(2, math.ceil(self.repeat_share * num_pages)),
            max(3, num_pages // 3 + 1),
            template_threshold,
        )


def _flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _flag_ambiguous_blocks(blocks: list[Block]) -> list[bool]:
    """Flag the blocks that a rare repeat can affect: all except ``FURNITURE`` and those in a page's only article."""
    article_starts = {block.span[0] for block in blocks if block.region == ARTICLE}
    return [
        block.region != FURNITURE
        and (block.region != ARTICLE or len(article_starts) > 1)
        for block in blocks
    ]


def _build_main_text(
    blocks: list[Block], repeated: list[bool], common: list[bool], template: list[bool]
) -> tuple[bytes, int, int]:
    """Return a page's text, the number of blocks removed only by repetition, and the number removed by markup."""
    repeated = [
        is_repeated and is_ambiguous
        for is_repeated, is_ambiguous in zip(repeated, _flag_ambiguous_blocks(blocks))
    ]
    content_indices = _select_content_blocks(blocks, repeated, common, template)
    all_false = [False] * len(blocks)
    num_repeated = len(
        set(_select_content_blocks(blocks, all_false, all_false, all_false)).difference(
            content_indices
        )
    )
    return (
        b"\n".join(blocks[i].text for i in content_indices),
        num_repeated,
        len(blocks) - len(content_indices) - num_repeated,
    )


def _select_content_blocks(
    blocks: list[Block], repeated: list[bool], common: list[bool], template: list[bool]
) -> list[int]:
    """Return the indices of the blocks that make up a page's main text."""
    region, body, extent = _locate_article(blocks, repeated, common, template)
    article_indices = [i for i in body if blocks[i].region == region]
    is_duplicate = _size(
        blocks, (i for i in article_indices if template[i])
    ) >= _DOMINANT_SHARE * _size(blocks, article_indices)
    removed = set() if is_duplicate else {i for i in article_indices if template[i]}
    removed |= {
        i for i in article_indices if blocks[i].suspect and blocks[i].mostly_links
    }
    removed |= _find_inline_boilerplate(
        blocks, [i for i in article_indices if i not in removed], common
    )
    remaining = [
        i
        for i in range(len(blocks))
        if not (i in removed if i in body else repeated[i])
    ]

    def is_content(block: Block) -> bool:
        return block.region == region and (
            region == ARTICLE or block.tag in (b"p", b"h1") or not block.mostly_links
        )

    return [i for i in remaining if i in extent and is_content(blocks[i])]


def _find_inline_boilerplate(
    blocks: list[Block], body: list[int], common: list[bool]
) -> set[int]:
    """Find common blocks that are suspect or are non-headings between unique blocks, unless the body is a near-duplicate."""
    unique_indices = [i for i in body if not common[i]]
    if 2 * _size(blocks, unique_indices) <= _size(blocks, body):
        return set()
    interior_indices = {
        i
        for i in body
        if unique_indices[0] < i < unique_indices[-1]
        and blocks[i].tag not in HEADING_TAGS
    }
    return {
        i for i in body if common[i] and (i in interior_indices or blocks[i].suspect)
    }


def _locate_article(
    blocks: list[Block], repeated: list[bool], common: list[bool], template: list[bool]
) -> tuple[int, range, range]:
    """Return the main content region and the block index ranges of the article's body and full extent.

    The region is the most specific one with at least a tenth of the text, weighted toward unique text. The body
    is its highest-weighted container. Unless the markup identifies it as an article, repeated blocks are trimmed
    from both ends, or only common blocks if it starts with its own title. The extent adds containers with the
    same name and a title above them, but not content that follows in other containers.
    """
    container_weights = Counter()
    region_weights = Counter()
    for block, is_repeated, is_template in zip(blocks, repeated, template):
        if block.region != FURNITURE:
            is_discounted = block.region != ARTICLE and (
                is_repeated or block.mostly_links
            )
            weight = len(block.text) * (
                1 if not is_discounted else 0.01 if is_template else 0.2
            )
            container_weights[block.region, tuple(block.span), block.setting] += weight
            region_weights[block.region] += weight
    if not container_weights:
        return PLAIN, range(0), range(0)
    region = max(
        candidate
        for candidate, weight in region_weights.items()
        if 10 * weight >= region_weights.total()
    )
    _, container_span, container_name = max(
        (key for key in container_weights if key[0] == region),
        key=container_weights.get,
    )

    region_indices = [i for i, block in enumerate(blocks) if block.region == region]
    body = _filter_blocks_in_spans(blocks, region_indices, [container_span])
    trim_mask = (
        common
        if blocks[body[0]].tag == b"h1"
        and not template[body[0]]
        and container_name != b"body"
        else repeated
    )
    unique_indices = [i for i in body if not trim_mask[i]]
    if region != ARTICLE and 2 * _size(blocks, unique_indices) > _size(
        blocks, (i for i in body if not template[i])
    ):
        body = unique_indices
    matching_spans = {
        tuple(block.span) for block in blocks if block.setting == container_name
    }
    extent_indices = body + [
        i
        for i in _filter_blocks_in_spans(blocks, region_indices, matching_spans)
        if not repeated[i]
    ]
    first, last = min(extent_indices), max(extent_indices)
    first = max(
        (
            i
            for i in region_indices
            if i <= first and blocks[i].tag == b"h1" and not template[i]
        ),
        default=first,
    )
    return region, range(body[0], body[-1] + 1), range(first, last + 1)


def _filter_blocks_in_spans(
    blocks: list[Block], indices: list[int], spans: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the indices whose block starts inside any span, i.e. where more spans have started than ended."""
    starts, ends = map(sorted, zip(*spans))
    return [
        i
        for i in indices
        if bisect(starts, blocks[i].span[0]) > bisect(ends, blocks[i].span[0])
    ]


def _size(blocks: list[Block], indices: Iterable[int]) -> int:
    return sum(len(blocks[i].text) for i in indices)
