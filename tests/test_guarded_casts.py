"""Tests for guards that skip TRY_CAST on non-numeric strings, which it is slow to reject."""

from datetime import date

import pytest

from basketwave.operators.conditions import guard_numeric_casts
from basketwave.plans.filter_views import FilterViews
from tests.compare import get_physical_plan
from tests.tables import rows_of, table

ATTRIBUTE_VALUES = [
    "2",
    " 3",
    "2.5",
    "N/A",
    "",
    None,
    ".",
    "-",
    "9d",
    "0x1p3",
    "1e2",
    "NaN",
    " -INF ",
    "Infinity",
    "٧",
    "a1",
]
TODDLER_CONDITION = "TRY_CAST(age_2 AS DOUBLE) BETWEEN 0 AND 3"


@pytest.fixture
def households(spark):
    rows = [
        {"hhkey": n, "dt_record": date(2023, 1, 1), "age_2": value}
        for n, value in enumerate(ATTRIBUTE_VALUES)
    ]
    return table(spark, "households", rows)


def test_guard_preserves_cast_results(households):
    casts = [
        f"Try_Cast(/* 🙂 */ `AGE_2` AS {dtype})"
        for dtype in ("double", "float", "int", "long", "decimal(9, 2)")
    ]
    casts.append(f"CASE {casts[0]} WHEN 2 THEN 7 WHEN 3 THEN {casts[2]} END")
    guarded_casts = [guard_numeric_casts(households, cast) for cast in casts]
    assert [sql.count("RLIKE") for sql in guarded_casts] == [1, 1, 1, 1, 1, 2]
    equality_condition = " AND ".join(
        f"{original} <=> {guarded}" for original, guarded in zip(casts, guarded_casts)
    )
    assert households.filter(equality_condition).count() == len(ATTRIBUTE_VALUES)


def test_other_casts_are_not_guarded(households):
    for condition in (
        "CAST(age_2 AS DOUBLE) < 3 -- not try_cast(age_2 AS int)",
        "try_cast(age_2 AS boolean) OR try_cast(hhkey AS int) = 1 OR try_cast(age_2 AS interval day) IS NULL",
        "exists(array(true), age_2 -> try_cast(age_2 AS int) = 1) OR age_3 = 'try_cast(age_2 AS int)'",
    ):
        assert guard_numeric_casts(households, condition) == condition


def test_view_guards_casts_and_preserves_original_definition(
    spark, households, tmp_path
):
    households.write.saveAsTable(
        "guarded_households", format="parquet", path=str(tmp_path / "snapshots")
    )
    views = FilterViews(
        spark, str(tmp_path / "filters"), ["acct_toys"], "guarded_households"
    )
    views.publish_condition("acct_toys", "Toddlers", TODDLER_CONDITION)
    view_df = spark.table("acct_toys.flth_toddlers")
    assert "RLIKE" in get_physical_plan(view_df)
    assert rows_of(view_df, "hhkey") == [(0,), (1,), (2,)]
    assert rows_of(views.definitions.read(), "condition") == [(TODDLER_CONDITION,)]
