"""Reporting periods, modeled as a data dimension so that a single job can process all of them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of, months_spanned
from basketwave.sources.schemas import month_partition_column

PERIOD_KEYS = ["month_end", "duration"]


def _to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def _from_month_index(index: int) -> date:
    return date(index // 12, index % 12 + 1, 1)


def month_range(start: date, end: date, step: int = 1) -> list[date]:
    """Return the first day of every ``step``-th month from the month of ``start`` to that of ``end``, inclusive."""
    return [
        _from_month_index(index)
        for index in range(_to_month_index(start), _to_month_index(end) + 1, step)
    ]


def _array_literal_sql(values: Iterable[object], element_type: str) -> str:
    """Build SQL for a constant array that takes a single plan node regardless of its length."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"


def _explode_periods(df: DataFrame, *bounds: str) -> DataFrame:
    periods_sql = ", ".join(f"({period})" for period in bounds)
    return df.selectExpr(
        "*",
        f"inline(array({periods_sql})) AS (month_end, duration, period_start, period_last_day)",
    )


@dataclass(frozen=True, order=True)
class Period:
    """A period of ``duration`` whole months, where ``month_end`` is the first day of the final month."""

    month_end: date
    duration: int

    def __post_init__(self) -> None:
        if self.month_end.day != 1:
            raise ValueError(
                f"month_end must be the first day of a month, not {self.month_end}"
            )
        if self.duration < 1:
            raise ValueError(
                f"duration must be at least one month, not {self.duration}"
            )

    @classmethod
    def year(cls, year: int) -> Period:
        """Create a period covering January to December of ``year``."""
        return cls(date(year, 12, 1), 12)

    @classmethod
    def between(cls, start: date, end: date) -> Period:
        """Create a period from ``start`` (inclusive) to ``end`` (exclusive)."""
        if start.day != 1 or end.day != 1:
            raise ValueError(
                f"a period is bounded by first days of months, not by {start} and {end}"
            )
        return cls(
            _from_month_index(_to_month_index(end) - 1),
            _to_month_index(end) - _to_month_index(start),
        )

    @property
    def start(self) -> date:
        return _from_month_index(_to_month_index(self.month_end) - self.duration + 1)

    @property
    def last_day(self) -> date:
        return _from_month_index(_to_month_index(self.month_end) + 1) - timedelta(
            days=1
        )


@dataclass(frozen=True)
class Calendar:
    """The reporting periods of a run: either explicitly ``listed``, or tumbling, e.g. every year, quarter or month."""

    durations: tuple[int, ...]
    listed: tuple[Period, ...] = ()

    @classmethod
    def of(cls, *periods: Period) -> Calendar:
        """Create a calendar from explicit periods, which may overlap."""
        if not periods:
            raise ValueError("a calendar needs at least one period")
        return cls(
            tuple(sorted({period.duration for period in periods})),
            tuple(sorted(set(periods))),
        )

    @classmethod
    def rolling(cls, month_ends: Iterable[date], durations: Iterable[int]) -> Calendar:
        """Create a calendar with one period per combination of end month and duration."""
        durations = tuple(durations)
        return cls.of(
            *(
                Period(month_end, duration)
                for month_end in month_ends
                for duration in durations
            )
        )

    @classmethod
    def every(cls, months: int) -> Calendar:
        """Create a calendar of tumbling periods aligned to January, covering all dates in the data."""
        if months not in (1, 2, 3, 4, 6, 12):
            raise ValueError(f"{months} months do not divide a year")
        return cls((months,))

    @property
    def overlap(self) -> float:
        """The average number of periods that each covered month belongs to."""
        months = [
            month
            for period in self.listed
            for month in month_range(period.start, period.month_end)
        ]
        return len(months) / len(set(months)) if months else 1

    def clip(self, df: DataFrame, date_col: str) -> DataFrame:
        """Drop rows dated outside all periods, using a predicate that is pushed down to the scan.

        If the table is partitioned by the month of ``date_col``, the other months' partitions are pruned.
        """
        if not self.listed:
            return df
        merged_ranges: list[list[date]] = []
        for period in sorted(self.listed, key=lambda period: period.start):
            if merged_ranges and period.start <= merged_ranges[-1][1] + timedelta(
                days=1
            ):
                merged_ranges[-1][1] = max(merged_ranges[-1][1], period.last_day)
            else:
                merged_ranges.append([period.start, period.last_day])
        for column in (
            (date_col, month_partition_column(date_col))
            if month_partition_column(date_col) in df.columns
            else (date_col,)
        ):
            predicates = (
                f"{column} BETWEEN DATE'{start}' AND DATE'{end}'"
                for start, end in merged_ranges
            )
            df = df.filter(" OR ".join(predicates))
        return df

    def overlapping(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Drop rows whose interval ends before the first period or begins after the last."""
        if not self.listed:
            return df
        min_date = min(period.start for period in self.listed)
        max_date = max(period.last_day for period in self.listed)
        return df.filter(
            f"{start_col} <= DATE'{max_date}' AND {end_col} >= DATE'{min_date}'"
        )

    def cut_short(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Cap each interval's end date so that open-ended intervals add no extra work.

        The cap is the end of the last listed period, or of the tumbling period in which the interval starts.
        """
        max_end = (
            f"DATE'{self.listed[-1].last_day}'"
            if self.listed
            else f"last_day({self._month_end_of(start_col)})"
        )
        return df.withColumn(
            end_col, F.expr(f"if({end_col} > {max_end}, {max_end}, {end_col})")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per listed period, adding the same columns as :meth:`attach`."""
        if not self.listed:
            raise ValueError("only a calendar of listed periods can be repeated over")
        bounds = (
            f"DATE'{p.month_end}', {p.duration}, DATE'{p.start}', DATE'{p.last_day}'"
            for p in self.listed
        )
        return _explode_periods(df, *bounds)

    def attach(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into one row per period containing its date, without a join.

        Adds ``month_end`` and ``duration``, and the bounds ``period_start`` and ``period_last_day``.
        """
        if self.listed:
            return self._attach_listed(df, date_col)
        (duration,), month_end = self.durations, self._month_end_of(date_col)
        bounds = f"{month_end}, {duration}, add_months({month_end}, {1 - duration}), last_day({month_end})"
        return _explode_periods(df, bounds).filter("month_end IS NOT NULL")

    def match(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Keep rows whose start and end dates exactly match a period's bounds, adding that period's columns."""
        with_periods = self.attach(
            self.clip(self.clip(df, start_col), end_col), start_col
        )
        return with_periods.filter(
            f"{start_col} = period_start AND {end_col} = period_last_day"
        )

    def period_number(self) -> Column:
        """Return the calendar index of each row's period, where consecutive periods differ by one."""
        month_index_sql = "year(month_end) * 12 + month(month_end) - 1"
        if not self.listed:
            return F.expr(f"int(({month_index_sql}) DIV {self.durations[0]})")
        first_month = _to_month_index(self.listed[0].month_end)
        last_month = _to_month_index(self.listed[-1].month_end)
        period_indices = {period: index for index, period in enumerate(self.listed)}
        period_lookup = (
            period_indices.get(Period(_from_month_index(end), n), -1)
            for end in range(first_month, last_month + 1)
            for n in self.durations
        )
        duration_indices = {
            duration: index for index, duration in enumerate(self.durations)
        }
        duration_lookup_sql = _array_literal_sql(
            (
                duration_indices.get(duration, 0)
                for duration in range(max(duration_indices) + 1)
            ),
            "int",
        )
        return F.expr(
            f"get({_array_literal_sql(period_lookup, 'int')}, ({month_index_sql} - {first_month}) * {len(duration_indices)} + get({duration_lookup_sql}, duration))"
        )

    def _attach_listed(self, df: DataFrame, date_col: str) -> DataFrame:
        """Attach listed periods using a lookup by month, so that only matching periods generate rows."""
        first_month = min(_to_month_index(period.start) for period in self.listed)
        periods_by_month: list[list[int]] = [
            []
            for _ in range(first_month, _to_month_index(self.listed[-1].month_end) + 1)
        ]
        for index, period in enumerate(self.listed):
            for month in range(
                _to_month_index(period.start), _to_month_index(period.month_end) + 1
            ):
                periods_by_month[month - first_month].append(index)
        month, sizes = (
            f"year({date_col}) * 12 + month({date_col}) - {first_month + 1}",
            list(map(len, periods_by_month)),
        )
        slice_start, slice_length = (
            f"get({_array_literal_sql(lookup, 'int')}, {month})"
            for lookup in (accumulate(sizes, initial=1), sizes)
        )
        exploded = df.selectExpr(
            "*",
            f"explode(slice({_array_literal_sql(chain(*periods_by_month), 'int')}, {slice_start}, {slice_length})) AS nth",
        )
        field_types = {
            "month_end": "date",
            "duration": "int",
            "period_start": "date",
            "period_last_day": "date",
        }
        field_values = zip(
            *((p.month_end, p.duration, p.start, p.last_day) for p in self.listed)
        )
        lookup_exprs = (
            f"{_array_literal_sql(values, sql_type)}[nth] AS {name}"
            for (name, sql_type), values in zip(field_types.items(), field_values)
        )
        return exploded.selectExpr("* EXCEPT (nth)", *lookup_exprs)

    def _month_end_of(self, date_col: str) -> str:
        """Build SQL for the final month of the tumbling period containing ``date_col``."""
        return f"add_months(trunc({date_col}, 'month'), pmod(-month({date_col}), {self.durations[0]}))"


def get_latest_month(movements: DataFrame) -> date | None:
    """Return the first day of the latest month with a purchase, i.e. the latest reportable ``month_end``."""
    return movements.agg(month_of(F.max("movedate"))).first()[0]


def get_available_periods(movements: DataFrame, durations: Iterable[int]) -> DataFrame:
    """Return every period ending in a loaded month, with its bounds, weight source and purchase count."""
    monthly_counts = movements.groupBy(month_of("movedate").alias("month")).count()
    # A single row with one entry per calendar month, regardless of table size.
    history = monthly_counts.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.collect_list(F.struct("month", "count")).alias("months"),
    )
    periods = (
        history.withColumn(
            "month_end", F.explode(months_spanned("first_month", "last_month"))
        )
        .withColumn("duration", F.explode(F.lit(list(durations))))
        .withColumn("period_start", F.expr("add_months(month_end, 1 - duration)"))
    )
    months_in_period = F.filter(
        "months",
        lambda entry: entry["month"].between(F.col("period_start"), F.col("month_end")),
    )
    return periods.select(
        *PERIOD_KEYS,
        "period_start",
        F.add_months("month_end", 1).alias("period_end"),
        F.when(F.col("duration") > 1, "continuous")
        .otherwise("monthly")
        .alias("weight_source"),
        (F.col("period_start") >= F.col("first_month")).alias("is_complete"),
        (F.col("month_end") == F.col("last_month")).alias("is_latest"),
        F.aggregate(
            months_in_period,
            F.lit(0).cast("bigint"),
            lambda acc, entry: acc + entry["count"],
        ).alias("purchases"),
    )
