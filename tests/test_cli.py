import shlex
from datetime import date

import pytest

from basketwave.cli import main
from basketwave.plans.market_exports import read_exports
from basketwave.sources.stored_table import StoredTable
from basketwave.streaming.exports import ExportIngestJob
from basketwave.streaming.purchases import CompensatedPurchases, Trips
from tests.compare import assert_same_rows
from tests.tables import purchases, rows_of, table


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    return lambda command: main(
        shlex.split(command.format(tables=f"--tables {awkward_folder}", out=tmp_path))
    )


def test_report_uses_published_filter_and_defaults_to_latest_month(
    spark, run, tmp_path, capsys
):
    run("publish-filters {tables} --output {out}/filters --clients acct_food")
    assert "published" in capsys.readouterr().out
    run(
        "report {tables} --output {out}/reports --by shop --positions 1 2 --filter {out}/filters acct_food Villages"
    )
    reports = spark.read.parquet(str(tmp_path / "reports")).selectExpr(
        "string(month_end)", "id_flt", "position_number"
    )
    assert rows_of(reports.distinct()) == [("2024-08-01", 7, 1), ("2024-08-01", 7, 2)]


def test_publish_filters_writes_all_outcomes_and_fails_on_mismatch(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        StoredTable, "rows_of", lambda stored_table, delivery: stored_table.read([])
    )
    with pytest.raises(SystemExit, match="2 filter.* mismatch"):
        run("publish-filters {tables} --conditions --output {out} --clients acct_food")
    (outcomes_path,) = (tmp_path / "outcomes").iterdir()
    assert (
        rows_of(spark.read.parquet(str(outcomes_path)), "status")
        == [("invalid_rule",)] * 2 + [("mismatch",)] * 2
    )
    run("refresh-filters {tables} --output {out}")
    assert len(list((tmp_path / "outcomes").iterdir())) == 2


def test_report_uses_built_axes(spark, run, tmp_path):
    run("build-axes {tables} --output {out}/axes")
    run(
        "report {tables} --output {out}/reports --built-axes {out}/axes --positions 1 1"
    )
    names = spark.read.parquet(f"{tmp_path}/reports").select("id_axis", "position_name")
    assert rows_of(names) == [
        (42, "dairy"),
        (43, "laundry"),
        (44, "snacks"),
        (45, "soft drinks"),
    ]


def test_report_includes_only_selected_axes(spark, run, tmp_path):
    run(
        "report {tables} --output {out} --last 2023-12 --product-axes 11 --shop-axes 31"
    )
    assert rows_of(
        spark.read.parquet(str(tmp_path)).select("id_axis", "id_axis_shop").distinct()
    ) == [(11, 31)]


def test_published_and_inline_conditions_produce_same_export(spark, run, tmp_path):
    rural_condition = "\"community_size = 'village'\""
    store_args = "{tables} --output {out}/filters --clients acct_food"
    with pytest.raises(SystemExit, match="flth_rural: empty"):
        run(f"publish-condition acct_food Rural false {store_args}")
    run(f"publish-condition acct_food Rural {rural_condition} {store_args}")
    run(
        "export {tables} --output {out}/exports --last 2023-12 --packing-codes 1 2 --product-groups dairy "
        "--published stored {out}/filters acct_food Rural --filter typed "
        + rural_condition
    )
    exports = read_exports(spark, str(tmp_path / "exports"))
    published, inline = (
        exports.filter(f"hh_filter = '{name}.csv'").drop("hh_filter")
        for name in ("stored", "typed")
    )
    assert published.count() > 0
    assert_same_rows(published, inline)


def test_pivot_reads_exports(spark, run, tmp_path):
    run(
        "export {tables} --output {out}/exports --first 2023-03 --last 2023-06 --packing-codes 1 2 "
        """--product-groups dairy --filter nobody false --filter rural "community_size = 'village'" """
    )
    assert sorted(path.name for path in (tmp_path / "exports").glob("*.csv")) == [
        f"kpi_12_2023-{month}-01__{name}.csv"
        for month in ("03", "06")
        for name in ("nobody", "rural")
    ]
    run("pivot {out}/exports --output {out}/digest")
    assert (
        "penetration_2023_06"
        in spark.read.parquet(str(tmp_path / "digest" / "pivot")).columns
    )


def test_audit_writes_findings(run, tmp_path):
    run("audit {tables} --output {out} --last 2023-12")
    assert {path.parent.name for path in tmp_path.glob("*/*.parquet")} == {
        "weights",
        "continuous_sample",
        "article_versions",
        "purchases",
        "product_axis",
    }


def test_stack_lists_writes_households_with_source_file(spark, run, tmp_path):
    (tmp_path / "a.csv").write_text("HH\n5\n")
    run("stack-lists {out} --output {out}/stack")
    assert rows_of(spark.read.parquet(str(tmp_path / "stack"))) == [(5, "a.csv")]


def test_standard_report_writes_output(spark, run, tmp_path):
    run("standard panel_turnover {tables} --output {out}/turnover")
    assert "fell_silent" in spark.read.parquet(str(tmp_path / "turnover")).columns


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    items = purchases({"hhkey": 1, "movedate": date(2023, 1, 1)})
    table(spark, "movements", items["movements"]).write.parquet(str(tmp_path / "inbox"))
    for _ in range(2):
        run("stream trips {tables} --inbox {out}/inbox --output {out}/trips")
    assert rows_of(
        Trips(spark, str(tmp_path / "trips")).result(), "hhkey", "n_items"
    ) == [(1, 1)]


def test_pair_purchases_joins_two_input_streams(spark, run, tmp_path):
    items = purchases({"hhkey": 1, "movedate": date(2023, 1, 1), "rwcompen": 2.0})
    for name in ("movements", "movement_panel"):
        table(spark, name, items[name]).write.parquet(str(tmp_path / name))
    run(
        "pair-purchases --purchases {out}/movements --panel-rows {out}/movement_panel --output {out}/pairs"
    )
    assert rows_of(
        CompensatedPurchases(spark, str(tmp_path / "pairs")).result(),
        "compensated_value",
    ) == [(20,)]


def test_watch_exports_ingests_csv_files(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "kpi__rural.csv").write_text("value,month_end\n2,2023-03-01\n")
    run("watch-exports {out}/inbox --output {out}/stack")
    ingested = ExportIngestJob(spark, str(input_dir), str(tmp_path / "stack")).result()
    assert rows_of(ingested, "hh_filter", "month_end", "value", "buyers") == [
        ("rural.csv", date(2023, 3, 1), 2, None)
    ]


def test_reports_read_from_loaded_store_and_live_view(
    spark, run, awkward_folder, tmp_path
):
    spark.read.parquet(f"{awkward_folder}/households.parquet").write.saveAsTable(
        "snapshots_for_jobs"
    )
    run("load-store {tables} --output {out}/store --months 2023-03")
    (control_sheet_path,) = (tmp_path / "store" / "control_sheets").iterdir()
    assert rows_of(
        spark.read.parquet(str(control_sheet_path)).select("month_start").distinct()
    ) == [(date(2023, 3, 1),)]
    run(
        "publish-views {tables} --output {out}/views --households snapshots_for_jobs --clients acct_food"
    )
    run("restore-views --output {out}/views --households snapshots_for_jobs")

    monthly_args = "{tables} --store {out}/store --durations 1"
    run(
        f"report {monthly_args} --output {{out}}/reports --view {{out}}/views snapshots_for_jobs acct_food Villages"
    )
    reports = spark.read.parquet(f"{tmp_path}/reports").selectExpr(
        "string(month_end)", "id_flt"
    )
    assert rows_of(reports.distinct()) == [("2023-03-01", 7)]
    run(f"group-report {monthly_args} --output {{out}}/groups --packing-codes 1 2 3")
    assert spark.read.parquet(f"{tmp_path}/groups").groupBy().sum(
        "value_share"
    ).first()[0] == pytest.approx(100)
