"""Tests for reading and writing CSV folders. The files are synthetic, and some are deliberately malformed."""

from datetime import date

import pytest

from basketwave import Calendar, Warehouse
from basketwave.operators.exports import coverage, dimensions
from basketwave.plans.market_exports import (
    summarize_exports,
    read_exports,
    write_filter_exports,
)
from basketwave.sources.csv_folder import (
    FILE,
    union_csv_by_name,
    load_household_lists,
    write_csv_by_source_file,
)
from tests.compare import assert_same_rows
from tests.tables import rows_of

MARCH, JUNE = date(2023, 3, 1), date(2023, 6, 1)


def write_files(root, files):
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8", newline="")
    return str(root)


@pytest.fixture
def exports(spark, tmp_path):
    files = {
        "kpi__1__all.csv": "month_end,id_shop,value\n2023-03-01,1,2.5\n2023-06-01,,\n",
        "kpi__1__Land + Küste 5%.csv": '\ufeffvalue,"a, note",month_end\r\n4,"say ""hi"" ",2023-03-01\r\n',
        "kpi__1__header.csv": "month_end,id_shop,value\n",
        "kpi__1__nothing.csv": "",
        "old/kpi__1__all.csv": "month_end,id_shop,value\n2020-01-01,9,9\n",
        "year=2020/kpi__0__all.csv": "other\n9\n",
    }
    return read_exports(spark, write_files(tmp_path / "my exports", files))


def test_columns_are_matched_by_header_and_subfolders_are_ignored(exports):
    assert exports.columns == ["hh_filter", "value", "a, note", "month_end", "id_shop"]
    assert rows_of(exports) == [
        ("Land + Küste 5%.csv", 4.0, 'say "hi" ', MARCH, None),
        ("all.csv", None, None, JUNE, None),
        ("all.csv", 2.5, None, MARCH, 1),
    ]


def test_coverage_reports_missing_periods_per_filter(exports):
    assert rows_of(coverage(exports)) == [
        ("Land + Küste 5%.csv", 1, 1, 1),
        ("all.csv", 2, 2, 0),
    ]


def test_dimensions_exclude_metric_columns(exports):
    assert dimensions(exports).columns == [
        "hh_filter",
        "a, note",
        "month_end",
        "id_shop",
    ]


def test_empty_folder_returns_expected_schema(spark, tmp_path):
    exports_df = read_exports(spark, str(tmp_path), expected=["month_end", "value"])
    assert exports_df.dtypes == [
        ("hh_filter", "string"),
        ("month_end", "date"),
        ("value", "double"),
    ]
    assert exports_df.collect() == []


def test_unparseable_number_raises(spark, tmp_path):
    with pytest.raises(Exception, match="a__b.csv is malformed.*much"):
        read_exports(
            spark, write_files(tmp_path, {"a__b.csv": "value\nmuch\n"})
        ).collect()


def test_pivot_averages_rows_with_same_position_name(spark, tmp_path):
    lines = [
        "position_number,position_name,month_end,value,buyers",
        "1,Total,2023-03-01,1,",
        "1,Total,2023-03-01,3,8",
        "2,,2023-06-01,5,6",
    ]
    folder = write_files(tmp_path / "in", {"kpi__urban.csv": "\n".join(lines)})
    summary = summarize_exports(spark, folder, str(tmp_path / "out"))
    assert summary.pivot.columns[3:] == [
        "value_2023_03",
        "value_2023_06",
        "buyers_2023_03",
        "buyers_2023_06",
    ]
    assert rows_of(summary.pivot) == [
        (1, "Total", "urban.csv", 2, None, 8, None),
        (2, None, "urban.csv", None, 5, None, 6),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "data")).count() == 3
    assert (tmp_path / "out" / "pivot.csv").read_text().splitlines()[1:] == [
        "1,Total,urban.csv,2.0,,8.0,",
        "2,,urban.csv,,5.0,,6.0",
    ]


def test_csv_files_round_trip_and_are_not_overwritten(spark, tmp_path):
    df = spark.sql(
        f"""VALUES ('a b.csv', ' "x", \\\\y\\n', 0.1D), ('ü=1.csv', NULL, 1e-300D) AS t({FILE}, name, value)"""
    )
    assert write_csv_by_source_file(df, str(tmp_path)) == ["a b.csv", "ü=1.csv"]
    assert write_csv_by_source_file(df.union(df), str(tmp_path)) == []
    assert_same_rows(union_csv_by_name(spark, str(tmp_path), {"value": "double"}), df)
    assert not [path for path in tmp_path.iterdir() if path.is_dir()]


def test_household_lists_are_unioned_regardless_of_header(spark, tmp_path):
    files = {
        "a.csv": "hhkey\n1\n1\n",
        "b.csv": "Household No\n1\n2\n",
        "c.csv": "7\n",
        "d.txt": "0\n3",
    }
    load_household_lists(spark, write_files(tmp_path, files), str(tmp_path / "out"))
    assert rows_of(spark.read.parquet(str(tmp_path / "out")), "hh", "file") == [
        (1, "a.csv"),
        (1, "a.csv"),
        (1, "b.csv"),
        (2, "b.csv"),
        (3, "d.txt"),
    ]


def test_household_list_with_two_columns_is_rejected(spark, tmp_path):
    files = {"a.csv": "hhkey\n1\n", "wide one.csv": "hhkey,age\n"}
    with pytest.raises(ValueError, match="wide one.csv"):
        load_household_lists(
            spark, write_files(tmp_path / "header", files), str(tmp_path / "out")
        )
    with pytest.raises(Exception, match="a.csv is malformed.*1,44"):
        load_household_lists(
            spark,
            write_files(tmp_path / "line", {"a.csv": "hhkey\n1,44\n"}),
            str(tmp_path / "out"),
        )


def test_hidden_files_are_read_and_metadata_files_are_skipped(spark, tmp_path):
    files = {
        "_a__x.csv": 'value,"two\nlines"\n1,"a\nb"\n',
        ".b__y.csv": "\nVALUE\n2\n",
        "_SUCCESS": "{\n}",
        ".c.crc": "x\ny",
    }
    exports_df = read_exports(spark, write_files(tmp_path / "exports", files))
    assert rows_of(exports_df, "hh_filter", "value", "`two\nlines`") == [
        ("x.csv", 1, "a\nb"),
        ("y.csv", 2, None),
    ]
    lists_folder = write_files(
        tmp_path / "lists", {"_x.csv": "hh\n1\n", "[y].csv": "hh\n2\n"}
    )
    assert rows_of(
        load_household_lists(spark, lists_folder, str(tmp_path / "out"))
    ) == [(1, "_x.csv"), (2, "[y].csv")]
    with pytest.raises(ValueError, match="_wide.csv"):
        load_household_lists(
            spark,
            write_files(tmp_path / "lists", {"_wide.csv": "a,b\n1,2\n"}),
            str(tmp_path / "no"),
        )


def test_repeated_export_preserves_existing_files_and_returns_stored_rows(
    spark, awkward_folder, tmp_path, caplog
):
    def export(tables, *months):
        market_options = {
            "panel": 1,
            "shop_axis": tables["axis_members"],
            "packing_codes": [1],
            "product_groups": ["dairy"],
        }
        return write_filter_exports(
            tables,
            str(tmp_path),
            Calendar.rolling(months, [12]),
            {"all": "true"},
            **market_options,
        )

    tables = Warehouse.from_folder(spark, awkward_folder)
    columns = ("month_end", "position_number", "value")
    initial_rows = rows_of(
        export(
            tables.replacing(movements=tables["movements"].filter("hhkey > 9")), MARCH
        ),
        *columns,
    )
    rerun_df = export(tables, MARCH, JUNE)
    assert rows_of(rerun_df, *columns) == rows_of(
        read_exports(spark, str(tmp_path)), *columns
    )
    assert (
        rows_of(rerun_df, *columns)[: len(initial_rows)] == initial_rows
        and rerun_df.count() > len(initial_rows) > 0
    )
    assert rows_of(rerun_df.select("hh_filter").distinct()) == [("all",)]
    assert "kpi_12_2023-03-01__all.csv" in caplog.text
