"""Incremental purchase batches, and pruning of existing tables to the rows a batch can match."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import PURCHASE_KEYS
from basketwave.sources.warehouse import Warehouse

# Broadcasting this many purchase keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class MovementBatch:
    """A batch of ``movements``, with the start dates of the ``months`` it covers and its row count (``size``)."""

    movements: DataFrame
    months: list[date]
    size: int

    @classmethod
    def of(cls, movements: DataFrame) -> Self:
        counts_by_month = dict(
            movements.groupBy(month_of("movedate")).count().collect()
        )
        return cls(movements, sorted(counts_by_month), sum(counts_by_month.values()))

    @property
    def calendar(self) -> Calendar:
        return Calendar.rolling(self.months, [1])

    @property
    def days(self) -> tuple[date, date]:
        """The inclusive date range from the start of the first month to the end of the last month."""
        return self.months[0], self.calendar.listed[-1].last_day

    def narrow(
        self, df: DataFrame, keys: Sequence[str] = tuple(PURCHASE_KEYS)
    ) -> DataFrame:
        """Drop rows that cannot match this batch on ``keys``, which must include ``movedate``.

        A small batch broadcasts its keys to filter the scan, so a few late-arriving records do not
        shuffle whole months of the table. A large batch only restricts the scan to its months.
        """
        if not self.size:
            return df.filter("false")
        return self.sharing(self.calendar.clip(df, "movedate"), keys)

    def sharing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join ``df`` to this batch on ``keys``, or return it unchanged if the batch is too large to broadcast."""
        if self.size > MAX_BROADCAST_KEYS:
            return df
        return df.join(
            F.broadcast(self.movements.select(*keys)), list(keys), "left_semi"
        )

    def within(self, tables: Warehouse) -> Warehouse:
        """Return the tables with ``movements`` replaced by this batch and the panel and axis tables pruned to it."""
        pruned_tables = {
            name: self.narrow(tables[name])
            for name in ("movement_panel", "axis_movement")
        }
        return tables.replacing(movements=self.movements, **pruned_tables)
