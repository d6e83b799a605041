"""Segment a panel into household groups by demographic axis or by filter.

Household attributes change over time, so each period uses one snapshot per household, dated at the start of its
last weight in the period (grain 'month') or 1 January of that year (grain 'year'). There is no fallback snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.operators.axes import (
    AXIS_KEYS,
    HOUSEHOLD,
    get_axis_keys,
    add_key_suffix,
)
from basketwave.operators.joins import (
    deduplicate_with_counts,
    join_on,
    disable_broadcast,
)
from basketwave.operators.periods import Calendar, get_latest_month
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.schemas import require_columns

Grain = Literal["month", "year"]
SNAPSHOT_KEYS = ["hhkey", "dt_record"]


def get_record_date(grain: Grain) -> Column:
    """Return the ``dt_record`` to look up for a row's ``snapshot_date`` at the given grain."""
    if grain not in get_args(Grain):
        raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")
    return (
        F.trunc("snapshot_date", "year") if grain == "year" else F.col("snapshot_date")
    )


def prune_snapshots(
    snapshots: DataFrame, calendar: Calendar, grain: Grain = "month"
) -> DataFrame:
    """Keep only the snapshots the calendar's periods can use, pruning partitions if the table is partitioned by month."""
    if grain == "month":
        return calendar.clip(snapshots, "dt_record")
    if year_starts := {
        date(year, 1, 1)
        for p in calendar.listed
        for year in range(p.start.year, p.month_end.year + 1)
    }:
        snapshots = Calendar.rolling(year_starts, [1]).clip(snapshots, "dt_record")
    return snapshots.filter(F.dayofyear("dt_record") == 1)


class StaleFilterError(ValueError):
    """Raised when a published member list predates the snapshots that a run requires."""


def attach_publish_metadata(
    members: DataFrame, identity: str, as_of: date | None
) -> DataFrame:
    """Store a member list's definition and latest source snapshot date as column metadata."""
    return members.withMetadata(
        "id_flt", {"identity": identity, "as_of": str(as_of or date.min)}
    )


def get_filter_fingerprint(members: DataFrame) -> str:
    """Return a filter's fingerprint: its definition if published, otherwise a hash of its members."""
    published_identity = _snapshots(members).schema["id_flt"].metadata.get("identity")
    return published_identity or str(
        _snapshots(members).distinct().agg(F.bit_xor(F.xxhash64("*"))).first()[0]
    )


def validate_filter_freshness(
    members: DataFrame, calendar: Calendar, movements: DataFrame
) -> None:
    """Raise if a published member list does not cover the run's last month, where it would have no members."""
    if as_of := _snapshots(members).schema["id_flt"].metadata.get("as_of"):
        last_month = (
            calendar.listed[-1].month_end
            if calendar.listed
            else get_latest_month(movements)
        )
        if last_month and last_month > date.fromisoformat(as_of):
            raise StaleFilterError(
                f"the filter knows snapshots up to {as_of}; refresh it to report on {last_month}"
            )


def _snapshots(members: DataFrame) -> DataFrame:
    require_columns(members, ["id_flt", "hhkey", "dt_year"], "the household filter")
    return members.selectExpr("hhkey", "dt_year AS dt_record", "id_flt")


@dataclass(frozen=True)
class HouseholdSegmentation:
    """Household groups for a KPI run. Create with :meth:`by_axis` or :meth:`by_filter`.

    ``members`` has one row per snapshot and group, with its multiplicity in ``copies``.
    """

    members: DataFrame
    keys: list[str]
    is_axis: bool
    grain: Grain = "month"
    standalone: bool = False

    @classmethod
    def by_axis(
        cls,
        axis: DataFrame,
        within: DataFrame | None = None,
        workload: Workload = UNKNOWN_WORKLOAD,
    ) -> HouseholdSegmentation:
        """Create one group per axis position, plus a group with all-null keys for unmatched households.

        If ``within`` is a filter's member list, households outside it are treated as unmatched.
        Duplicate axis rows multiply volumes and population.
        """
        require_columns(axis, [*AXIS_KEYS, *SNAPSHOT_KEYS], "the household axis")
        members = deduplicate_with_counts(
            add_key_suffix(workload.gather(axis, *SNAPSHOT_KEYS), HOUSEHOLD),
            *SNAPSHOT_KEYS,
            *get_axis_keys(HOUSEHOLD),
        )
        if within is not None:
            members = members.join(
                disable_broadcast(_snapshots(within).drop("id_flt").distinct()),
                SNAPSHOT_KEYS,
            )
        return cls(members, get_axis_keys(HOUSEHOLD), is_axis=True)

    @classmethod
    def by_filter(
        cls, members: DataFrame, grain: Grain = "month", standalone: bool = False
    ) -> HouseholdSegmentation:
        """Create one group per ``id_flt`` in a member list, deduplicating its members.

        By default, the buyer correction is fitted on the whole panel and allocated to the groups. A
        ``standalone`` filter is treated as a separate panel instead.
        """
        members = _snapshots(members).distinct().withColumn("copies", F.lit(1.0))
        return cls(
            members, ["id_flt"], is_axis=False, grain=grain, standalone=standalone
        )

    def during(self, calendar: Calendar) -> HouseholdSegmentation:
        """Return a copy of this segmentation with only the snapshots the calendar's periods can use."""
        return replace(
            self, members=prune_snapshots(self.members, calendar, self.grain)
        )

    def assign(self, households: DataFrame, unless: Column | None = None) -> DataFrame:
        """Join each row (``hhkey``, ``snapshot_date``) to its groups, adding the group keys and ``copies``.

        Rows matching ``unless`` pass through with null group keys.
        """
        unless = F.lit(False) if unless is None else unless
        with_record_date = households.withColumn(
            "dt_record", get_record_date(self.grain)
        )
        joined = join_on(
            with_record_date,
            disable_broadcast(self.members),
            SNAPSHOT_KEYS,
            "left",
            condition=~unless,
        )
        if not self.is_axis:
            joined = joined.filter(unless | F.isnotnull("copies"))
        return joined.drop("dt_record").fillna({"copies": 1.0})


def compute_filter_sizes(
    rules: DataFrame, members: DataFrame, waves: DataFrame
) -> DataFrame:
    """Compute the household count and population per rule and grain from a single period's ``waves``."""
    grains = F.array(
        *(
            F.struct(F.lit(g).alias("grain"), get_record_date(g).alias("dt_year"))
            for g in get_args(Grain)
        )
    )
    sizes = (
        waves.select("hhkey", "projected", F.inline(grains))
        .join(disable_broadcast(members.distinct()), ["hhkey", "dt_year"])
        .groupBy("request_id", "grain")
        .agg(F.count("*").alias("households"), F.sum("projected").alias("population"))
    )
    rule_grains = rules.select(
        "request_id", F.explode(F.lit(list(get_args(Grain)))).alias("grain")
    )
    return rule_grains.join(sizes, ["request_id", "grain"], "left").fillna(
        0, ["households", "population"]
    )
