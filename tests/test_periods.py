from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketwave.operators.periods import (
    Calendar,
    Period,
    get_available_periods,
    get_latest_month,
)
from tests.compare import get_physical_plan
from tests.tables import rows_of, table


def make_movements_df(spark, *days):
    return table(spark, "movements", [{"movedate": day} for day in days])


@given(st.dates(date(1990, 1, 1), date(2090, 1, 1)), st.integers(1, 120))
def test_period_round_trips_through_bounds(day, duration):
    period = Period(day.replace(day=1), duration)
    assert Period.between(period.start, period.last_day + timedelta(days=1)) == period


def test_period_spans_whole_months():
    period = Period(date(2024, 2, 1), 3)
    assert (period.start, period.last_day) == (date(2023, 12, 1), date(2024, 2, 29))
    with pytest.raises(ValueError, match="first day"):
        Period(date(2024, 2, 29), 3)
    with pytest.raises(ValueError, match="at least one month"):
        Period(date(2024, 2, 1), 0)


def test_attach_assigns_date_to_all_containing_periods(spark):
    calendar = Calendar.rolling([date(2023, 3, 1), date(2023, 4, 1)], [1, 3])
    df = make_movements_df(
        spark, date(2022, 12, 31), date(2023, 1, 1), date(2023, 3, 31), date(2023, 5, 1)
    )
    assert rows_of(
        calendar.attach(df, "movedate"), "movedate", "month_end", "duration"
    ) == [
        (date(2023, 1, 1), date(2023, 3, 1), 3),
        (date(2023, 3, 31), date(2023, 3, 1), 1),
        (date(2023, 3, 31), date(2023, 3, 1), 3),
        (date(2023, 3, 31), date(2023, 4, 1), 3),
    ]


def test_attach_generates_only_matching_periods_without_filter(spark):
    calendar = Calendar.of(
        *(
            Period(date(year, 6, 1), months)
            for year in range(1900, 2100)
            for months in (1, 3)
        )
    )
    days = [
        date(1900, 3, 31),
        date(1900, 4, 1),
        date(2000, 1, 1),
        date(2099, 6, 30),
        date(2099, 7, 1),
        None,
    ]
    df = calendar.attach(make_movements_df(spark, *days), "movedate")
    assert rows_of(df, "movedate", "period_start", "period_last_day") == sorted(
        (day, p.start, p.last_day)
        for day in days
        for p in calendar.listed
        if day and p.start <= day <= p.last_day
    )
    assert "Filter" not in get_physical_plan(df)


def test_calendar_quarters_are_derived_from_input_dates(spark):
    df = Calendar.every(3).attach(
        make_movements_df(spark, date(1999, 12, 31), date(2040, 1, 1)), "movedate"
    )
    assert rows_of(df, "period_start", "month_end", "period_last_day") == [
        (date(1999, 10, 1), date(1999, 12, 1), date(1999, 12, 31)),
        (date(2040, 1, 1), date(2040, 3, 1), date(2040, 3, 31)),
    ]


def test_clip_filters_out_dates_between_disjoint_periods(spark):
    df = make_movements_df(
        spark, date(2021, 12, 31), date(2022, 6, 1), date(2023, 1, 1)
    )
    clipped_df = Calendar.of(Period.year(2021), Period.year(2023)).clip(df, "movedate")
    assert rows_of(clipped_df, "movedate") == [
        (date(2021, 12, 31),),
        (date(2023, 1, 1),),
    ]


def test_interval_is_truncated_at_period_end(spark):
    end_dates = (date(2023, 2, 28), date.max)
    df = table(
        spark,
        "weights_monthly",
        [{"dt_start": date(2023, 2, 1), "dt_end": end} for end in end_dates],
    )
    for calendar, end in (
        (Calendar.of(Period.year(2023)), date(2023, 12, 31)),
        (Calendar.every(3), date(2023, 3, 31)),
    ):
        assert rows_of(calendar.cut_short(df, "dt_start", "dt_end"), "dt_end") == [
            (end_dates[0],),
            (end,),
        ]


def test_available_periods_include_months_without_purchases(spark):
    df = make_movements_df(spark, date(2023, 1, 5), date(2023, 3, 9), date(2023, 3, 9))
    assert get_latest_month(df) == date(2023, 3, 1)
    assert rows_of(
        get_available_periods(df, [2]),
        "month_end",
        "is_complete",
        "is_latest",
        "purchases",
    ) == [
        (date(2023, 1, 1), False, False, 1),
        (date(2023, 2, 1), True, False, 1),
        (date(2023, 3, 1), True, True, 2),
    ]


@pytest.mark.parametrize(
    "calendar",
    [
        Calendar.every(3),
        Calendar.every(12),
        Calendar.of(
            Period.year(2021),
            Period(date(2021, 12, 1), 1),
            Period(date(2023, 2, 1), 5),
            Period.year(2024),
        ),
    ],
)
def test_period_numbers_are_ordered_and_consecutive(spark, calendar):
    dates_df = spark.range(60).selectExpr(
        "add_months(DATE'2020-01-15', int(id)) AS day"
    )
    periods_df = (
        calendar.attach(dates_df, "day")
        .select("month_end", "duration", calendar.period_number())
        .distinct()
    )
    numbers = [number for *_, number in sorted(periods_df.collect())]
    assert len(numbers) > 3 and numbers == list(
        range(numbers[0], numbers[0] + len(numbers))
    )
