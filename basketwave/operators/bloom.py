"""A Bloom filter that drops rows with no join match at scan time, before they are shuffled.

This is a split-block filter (Putze, Sanders and Singler, 2007) stored as a table with one row per
block. A key's hash selects a block and one bit in each of that block's words. The filter is built
with an aggregation and probed with a broadcast join, both of which run in generated code.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast bit array at 32 MB.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 4
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
# The false positive rate is about 3% at eight bits per distinct key, and over 50% at two bits.
_BITS_WANTED, _BITS_NEEDED = 8, 2


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` blocks over ``keys`` (column name to type); ``blocks`` is ``None`` if capacity is exceeded."""

    keys: dict[str, str]
    size: int
    blocks: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, columns: list[str], max_blocks: int = MAX_BLOCKS
    ) -> Self:
        """Build a filter sized by row count, or a no-op filter if the keys would saturate ``max_blocks`` blocks.

        Rows with duplicate keys, such as one purchase in several positions, set the same bits. If the row
        count exceeds capacity, an approximate distinct count is used instead, at the cost of an extra scan.
        """
        key_types = dict(df.select(*columns).dtypes)
        count = df.count()
        capacity = max_blocks * _BLOCK_BITS // _BITS_NEEDED
        if count > capacity:
            count = df.agg(F.approx_count_distinct(F.xxhash64(*columns))).first()[0]
        if count > capacity:
            return cls(key_types, 0, None)
        num_blocks = min(count * _BITS_WANTED // _BLOCK_BITS + 1, max_blocks)
        block_sql, bit_masks = _bit_positions_sql(key_types, num_blocks)
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
        )
        return cls(
            key_types,
            num_blocks,
            df.groupBy(F.expr(block_sql).alias("bloom_block")).agg(*word_aggs),
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose keys may be in the filter. The subsequent exact join removes false positives."""
        if self.blocks is None:
            return df
        block_sql, bit_masks = _bit_positions_sql(self.keys, self.size)
        conditions = [
            f"bloom_block = {block_sql}",
            *(f"({word} & {mask}) != 0" for word, mask in bit_masks.items()),
        ]
        return df.join(
            F.broadcast(self.blocks), F.expr(" AND ".join(conditions)), "left_semi"
        )


def _bit_positions_sql(
    key_types: dict[str, str], num_blocks: int
) -> tuple[str, dict[str, str]]:
    """Return SQL for a row's block index and its bit mask in each word, taken from disjoint bits of one hash."""
    hash_sql = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in key_types.items())})"
    bit_masks = {
        f"bloom_word_{n}": f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    return (
        f"shiftrightunsigned({hash_sql}, {6 * _WORDS_PER_BLOCK}) % {num_blocks}",
        bit_masks,
    )
