import shutil
from datetime import date
from pathlib import Path

import pytest

from basketwave import Calendar, MonthStore, Period, Warehouse, position_kpis
from basketwave.operators.filters import condition_members
from basketwave.operators.households import prune_snapshots
from basketwave.plans.month_store import DATED_TABLES
from basketwave.queries.directory import STANDARD_REPORTS
from basketwave.sources.schemas import (
    TABLE_SCHEMAS,
    MissingColumnsError,
    month_partition_column,
)
from tests.compare import assert_same_rows
from tests.tables import purchases, rows_of, warehouse

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def loaded(spark, awkward_folder, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("store"))
    MonthStore(spark, store_path).load(Warehouse.from_folder(spark, awkward_folder))
    return store_path


def test_round_trip_preserves_all_rows(spark, awkward_folder, loaded):
    for name in DATED_TABLES:
        stored_df = (
            MonthStore(spark, loaded)
            .read(name)
            .drop(month_partition_column(TABLE_SCHEMAS[name].dated_by))
        )
        assert_same_rows(
            stored_df, spark.read.parquet(f"{awkward_folder}/{name}.parquet")
        )


@pytest.mark.parametrize(
    "name",
    ["kpi_all_axes", "universe_kpi_by_shop", "axis_facts", "purchase_dropout_audit"],
)
def test_reports_from_store_match_reports_from_source(
    spark, awkward_folder, loaded, monkeypatch, name
):
    expected = STANDARD_REPORTS[name](spark, awkward_folder)
    stored_tables = MonthStore(spark, loaded).tables(
        Warehouse.from_folder(spark, awkward_folder)
    )
    monkeypatch.setattr(Warehouse, "from_folder", lambda *_: stored_tables)
    assert_same_rows(STANDARD_REPORTS[name](spark, awkward_folder), expected)


def test_single_month_run_prunes_other_partitions(
    spark, awkward_folder, loaded, tmp_path, capsys
):
    store_copy = shutil.copytree(loaded, tmp_path / "store")
    for file in Path(store_copy).rglob("*.parquet"):
        if file.parent.name != f"part={MARCH}":
            # Corrupt the file so the run fails if it is read.
            file.write_bytes(b"not Parquet")

    def build_report(tables):
        calendar = Calendar.of(Period(MARCH, 1))
        urban_df = condition_members(
            prune_snapshots(tables["households"], calendar),
            {1: "community_size <> 'village'"},
        )
        options = {
            "household_axis": tables["axis_household"],
            "household_filter": urban_df,
            "repeat_rate": True,
        }
        return position_kpis(tables, calendar, panel=1, **options).table

    source_tables = Warehouse.from_folder(spark, awkward_folder)
    pruned_df = build_report(MonthStore(spark, str(store_copy)).tables(source_tables))
    pruned_df.explain("formatted")
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "ReadSchema" in node and "/store/" in node
    ]
    assert len(scans) >= 5 and all(
        "PartitionFilters" in scan and str(MARCH) in scan for scan in scans
    )
    assert_same_rows(pruned_df, build_report(source_tables))


def test_reloading_month_overwrites_only_that_partition(spark, tmp_path):
    def load_and_summarize(*records, **options):
        purchase_data = purchases(
            *(
                {"hhkey": 1, "movedate": day, "valuetot": amount}
                for day, amount in records
            )
        )
        batch = warehouse(spark, **purchase_data)
        batch_with_note = batch.replacing(
            movements=batch["movements"].selectExpr("*", "'x' AS `till note`")
        )
        MonthStore(spark, str(tmp_path)).load(
            batch_with_note, names=["movements"], **options
        )
        return rows_of(
            MonthStore(spark, str(tmp_path))
            .control_sheet(names=["movements"])
            .drop("table_name")
        )

    initial_records = (
        (JANUARY, 1.0),
        (date(2023, 1, 31), 2.0),
        (FEBRUARY, None),
        (MARCH, 4.0),
    )
    assert load_and_summarize(*initial_records) == [
        (JANUARY, 2, 2, 3),
        (FEBRUARY, 1, 1, None),
        (MARCH, 1, 1, 4),
    ]
    store = MonthStore(spark, str(tmp_path))
    january_files = store.table("movements").read([JANUARY]).inputFiles()
    assert load_and_summarize((FEBRUARY, 5.0)) == [
        (JANUARY, 2, 2, 3),
        (FEBRUARY, 1, 1, 5),
        (MARCH, 1, 1, 4),
    ]
    assert load_and_summarize((JANUARY, 9.0), months=[MARCH]) == [
        (JANUARY, 2, 2, 3),
        (FEBRUARY, 1, 1, 5),
    ]
    assert store.table("movements").read([JANUARY]).inputFiles() == january_files
    assert rows_of(store.read("movements"), "till note") == [("x",)] * 3


def test_batch_with_schema_mismatch_writes_nothing(spark, tmp_path):
    store = MonthStore(spark, str(tmp_path))
    batch = warehouse(spark)
    with pytest.raises(MissingColumnsError, match="continuo"):
        store.load(
            batch.replacing(weights_monthly=batch["weights_monthly"].drop("continuo"))
        )
    with pytest.raises(FileNotFoundError, match="movements"):
        store.read("movements")
    store.load(batch, names=["movements"])
    assert store.read("movements").isEmpty()
    with pytest.raises(ValueError, match="recordau"):
        store.load(batch.replacing(movements=batch["movements"].drop("recordau")))
