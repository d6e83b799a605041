"""Check that each standard report with a reference SQL query returns the same rows as that query."""

from importlib import import_module

import pytest

from basketwave.queries.directory import STANDARD_REPORTS
from tests.compare import assert_same_rows, data_folder, get_physical_plan, run_sql

REPORTS = {
    name: (report, sql)
    for name, report in STANDARD_REPORTS.items()
    if (sql := getattr(import_module(f"{report.__module__}_sql"), name.upper(), None))
}

# Operators that must not appear in a physical plan: row-at-a-time Python UDFs and Cartesian or nested loop joins.
UNSCALABLE_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_dirty_data(spark, awkward_folder, name):
    report, sql = REPORTS[name]
    result = report(spark, awkward_folder)
    expected = run_sql(sql, awkward_folder)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", ["kpi_batch_report", "kpi_pivot", "filter_publish", "heavy_light_buyers"]
)
def test_report_matches_reference_sql_on_generated_data(spark, name):
    report, sql = REPORTS[name]
    folder = data_folder("sf0.01")
    assert_same_rows(report(spark, folder), run_sql(sql, folder))
