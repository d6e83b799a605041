"""A segment tree index of the rules matching a value. A lookup costs one binary search plus the number of matches.

The sorted values and bounds used by the rules split the value domain into *cells*: cell 2i + 1 is the
i-th value itself, and even cells are the gaps between values. Every rule (a range, an include list or an
exclude list) then maps to a few intervals of cells. The tree stores each interval in at most two nodes per
level, so regardless of overlap, a value's matching rules are those on the path from its cell to the root.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from basketwave.functions.text import quote_sql_string

# Rule id, start cell (inclusive) and end cell (exclusive).
_RuleInterval = tuple[int, int, int]


@dataclass(frozen=True)
class RuleIndex:
    """A segment tree over sorted ``values`` of a SQL type. ``nodes`` holds rule ids; the parent of node n is n // 2."""

    values: list
    sql_type: str
    nodes: list[list[int]]
    first_leaf: int

    @classmethod
    def of_ranges(cls, range_rules: list[tuple[int, float, float]]) -> Self:
        """Index numeric range rules (id, lo, hi). Bounds are inclusive, and reversed bounds match nothing."""
        cells = _map_values_to_cells(
            bound for _, *bounds in range_rules for bound in bounds
        )
        return cls._of_runs(
            cells,
            "double",
            ((rule_id, cells[lo], cells[hi] + 1) for rule_id, lo, hi in range_rules),
        )

    @classmethod
    def of_lists(cls, list_rules: list[tuple[int, list[str], bool]]) -> Self:
        """Index string list rules (id, entries, negated). A rule matches its entries or, if negated, all other strings."""
        cells = _map_values_to_cells(
            entry for _, entries, _ in list_rules for entry in entries
        )

        def iter_intervals() -> Iterator[_RuleInterval]:
            for rule_id, entries, negated in list_rules:
                entry_cells = sorted({cells[entry] for entry in entries})
                if negated:
                    yield from (
                        (rule_id, excluded_cell + 1, end)
                        for excluded_cell, end in pairwise(
                            [-1, *entry_cells, 2 * len(cells) + 1]
                        )
                    )
                else:
                    yield from ((rule_id, cell, cell + 1) for cell in entry_cells)

        return cls._of_runs(cells, "string", iter_intervals())

    @classmethod
    def _of_runs(
        cls, cells: dict, sql_type: str, intervals: Iterable[_RuleInterval]
    ) -> Self:
        first_leaf = 1 << (2 * len(cells)).bit_length()
        nodes: list[list[int]] = [[] for _ in range(first_leaf + 2 * len(cells) + 1)]
        for rule_id, start, end in intervals:
            start, end = start + first_leaf, end + first_leaf
            while start < end:
                if start % 2:
                    nodes[start].append(rule_id)
                if end % 2:
                    nodes[end - 1].append(rule_id)
                start, end = (start + 1) // 2, end // 2
        return cls(list(cells), sql_type, nodes, first_leaf)

    def leaf_of(self, value_col: str) -> str:
        """Build SQL that finds the leaf node for a column's value by binary search. A null value yields null."""
        values_sql = _array_literal_sql([None, *self.values], f"array<{self.sql_type}>")
        steps_sql = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.values).bit_length()))
        )
        merge_sql = f"(rank, step) -> if(get({values_sql}, rank | step) <= {value_col}, rank | step, rank)"
        finish_sql = f"rank -> shiftleft(rank, 1) + if({values_sql}[rank] = {value_col}, {self.first_leaf - 1}, {self.first_leaf})"
        return f"if({value_col} IS NULL, NULL, aggregate(array({steps_sql}), 0, {merge_sql}, {finish_sql}))"

    def rules_above(self, leaf_col: str) -> str:
        """Build SQL that collects the rule ids on the path from a leaf to the root. A null leaf yields an empty array."""
        used_heights = {
            self.first_leaf.bit_length() - node.bit_length()
            for node, rule_ids in enumerate(self.nodes)
            if rule_ids
        }
        heights_sql = ", ".join(map(str, sorted(used_heights) or [0]))
        nodes_sql = _array_literal_sql(self.nodes, "array<array<bigint>>")
        matches_sql = f"flatten(transform(array({heights_sql}), height -> {nodes_sql}[shiftright({leaf_col}, height)]))"
        return f"if({leaf_col} IS NULL, array(), {matches_sql})"


def _map_values_to_cells(values: Iterable) -> dict:
    """Map the sorted distinct values to odd-numbered cells.

    Python sorts strings by code point and Spark by UTF-8 bytes, which gives the same order.
    """
    return {value: 2 * index + 1 for index, value in enumerate(sorted(set(values)))}


def _array_literal_sql(values: list, sql_type: str) -> str:
    """Build SQL for a constant array that takes a single plan node regardless of its length."""
    return f"from_json({quote_sql_string(json.dumps(values, separators=(',', ':')))}, '{sql_type}')"
