from datetime import date

import pytest

from basketwave.plans.monthly_tables import HouseholdMonths, MonthlyTotals
from tests.tables import purchases, rows_of, warehouse, weight

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def tables(spark):
    purchase_data = purchases(
        {"hhkey": 1, "movedate": JANUARY},
        {"hhkey": 1, "movedate": FEBRUARY},
        {"hhkey": 1, "movedate": FEBRUARY, "position_number": 3, "valuetot": None},
        {"hhkey": 1, "movedate": FEBRUARY, "valuetot": 5.0},
        {"hhkey": 1, "movedate": FEBRUARY, "position_number": 2},
        {"hhkey": 99, "movedate": JANUARY},
    )
    return warehouse(
        spark,
        weights_monthly=[weight(1, JANUARY), weight(1, FEBRUARY)],
        **purchase_data
    )


@pytest.mark.parametrize(
    "broadcast_keys", [0, 100], ids=["large deliveries", "small deliveries"]
)
def test_merge_is_idempotent_and_restates_only_affected_months(
    tables, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "basketwave.operators.arrivals.MAX_BROADCAST_KEYS", broadcast_keys
    )
    totals = MonthlyTotals(tables, str(tmp_path), panel=1)
    totals.merge(tables["movements"].filter("id_rec < 3"), "first")
    january_files = totals.table.read([JANUARY]).inputFiles()
    for _ in range(2):
        totals = MonthlyTotals(tables, str(tmp_path), panel=1)
        totals.merge(tables["movements"].filter("id_rec >= 3"), "second")
    assert rows_of(totals.restatements("second").drop("id_axis")) == [
        (JANUARY, 1, 1, 10, 10, "kept"),
        (FEBRUARY, 1, 2, 15, 10, "restated"),
        (FEBRUARY, 2, 1, 10, None, "new"),
        (FEBRUARY, 3, 1, 0, 0, "kept"),
    ]
    assert totals.table.read([JANUARY]).inputFiles() == january_files


def test_household_months_refresh_overwrites_or_clears_selected_months(
    tables, tmp_path
):
    HouseholdMonths(tables, str(tmp_path), panel=1).refresh()
    filtered_tables = tables.replacing(
        movements=tables["movements"].filter("id_rec = 3")
    )
    household_months = HouseholdMonths(filtered_tables, str(tmp_path), panel=1)
    household_months.refresh([FEBRUARY])
    assert rows_of(household_months.read(), "month_start", "value") == [
        (JANUARY, 10),
        (FEBRUARY, 5),
    ]
    household_months.refresh([JANUARY])
    assert rows_of(household_months.read(), "month_start", "value") == [(FEBRUARY, 5)]
