from datetime import date
from uuid import uuid4

import pytest

from basketwave import Calendar, FilterViews, position_kpis
from tests.compare import get_physical_plan
from tests.tables import purchases, rows_of, table, warehouse, weight

JANUARY, JUNE = date(2023, 1, 1), date(2023, 6, 1)
SNAPSHOT_COLUMNS = ("hhkey", "dt_record", "community_size", "age_2")


class ClientFixture:
    """An isolated test client with its own catalog table of household snapshots."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, str(folder)
        self.client = f"client_{uuid4().hex}"
        self.table = f"snapshots_{uuid4().hex}"
        self.add(
            (1, JANUARY, "village", "3"),
            (1, JANUARY, "village", "3"),
            (2, JANUARY, "capital", "40"),
        )

    def add(self, *rows):
        snapshots_df = table(
            self._spark,
            "households",
            [dict(zip(SNAPSHOT_COLUMNS, row)) for row in rows],
        )
        snapshots_df.coalesce(1).write.partitionBy("dt_record").saveAsTable(
            self.table, mode="append"
        )

    def views(self):
        return FilterViews(self._spark, self._folder, [self.client], self.table)

    def publish(self, *rules):
        defaults = {
            "client_schema": self.client,
            "rule_kind": "in",
            "attrs": ["community_size"],
            "vals": ["village"],
        }
        rows = [
            {"request_id": request_id, **defaults, **rule}
            for request_id, rule in enumerate(rules)
        ]
        result_df = self.views().publish(table(self._spark, "filter_requests", rows))
        return [row[1:] for row in rows_of(result_df, "request_id", "status", "id_flt")]

    def read(self, view_name):
        return rows_of(self._spark.sql(f"SELECT * FROM {self.client}.{view_name}"))

    def sizes(self):
        return rows_of(
            self.views().sizes(), "flt_name", "snapshots", "households", "last_date"
        )


@pytest.fixture
def desk(spark, tmp_path):
    return ClientFixture(spark, tmp_path)


def test_views_reflect_added_and_deleted_snapshots_without_republishing(spark, desk):
    assert desk.publish({"flt_label": "Rural"}) == [("published", 1)]
    result_df = desk.views().publish_condition(
        desk.client, "Adults", "int(age_2) > 17 -- grown up"
    )
    assert rows_of(result_df, "status", "id_flt", "households") == [("published", 2, 1)]
    assert desk.read("flth_rural") == [(1, 1, JANUARY)] * 2 and desk.read(
        "flth_adults"
    ) == [(2, 2, JANUARY)]

    desk.add((3, JUNE, "village", "N/A"))
    assert desk.sizes() == [
        ("flth_adults", None, None, None),
        ("flth_rural", 3, 2, JUNE),
    ]
    tables = warehouse(
        spark,
        weights_monthly=[weight(3, JUNE)],
        **purchases({"hhkey": 3, "movedate": JUNE}),
    )
    rural_df = desk.views().members(desk.client, "Rural")
    report_df = position_kpis(
        tables, Calendar.rolling([JUNE], [1]), panel=1, household_filter=rural_df
    ).table
    assert rows_of(report_df, "id_flt", "value") == [(1, 10)]

    spark.sql(
        f"ALTER TABLE {desk.table} DROP PARTITION (dt_record = '{JUNE}'), PARTITION (dt_record = '{JANUARY}')"
    )
    assert desk.sizes() == [("flth_adults", 0, 0, None), ("flth_rural", 0, 0, None)]


def test_publish_replaces_only_target_view_and_skips_rejected_requests(spark, desk):
    desk.publish({"flt_label": "Target"}, {"flt_label": "Rural"})
    results = desk.publish(
        {
            "flt_label": "TARGET",
            "rule_kind": "range",
            "attrs": ["age_2", "age_3"],
            "lo": 18,
            "hi": 99,
        },
        {"flt_label": "Rural", "vals": ["nowhere"]},
        {"flt_label": "Gardens", "attrs": ["garden"]},
        {"flt_label": "Theirs", "client_schema": "stranger"},
    )
    assert results == [
        ("published", 1),
        ("empty", None),
        ("invalid_rule", None),
        ("bad_client", None),
    ]
    assert (
        desk.read("flth_target") == [(1, 2, JANUARY)]
        and desk.read("flth_rural") == [(2, 1, JANUARY)] * 2
    )
    views_df = spark.sql(f"SHOW VIEWS IN {desk.client}").filter("NOT isTemporary")
    assert rows_of(views_df, "viewName") == [("flth_rural",), ("flth_target",)]
    assert not spark.catalog.databaseExists("stranger")
    assert (
        "ReadSchema: struct<hhkey:bigint,community_size:string>"
        in get_physical_plan(spark.table(f"{desk.client}.flth_rural"))
    )


def test_restore_recreates_dropped_views_from_definitions(spark, desk):
    desk.publish({"flt_label": "Rural", "id_flth": 7})
    desk.views().publish_condition(desk.client, "Capital", "community_size = 'capital'")
    spark.sql(f"DROP SCHEMA {desk.client} CASCADE")
    assert desk.sizes() == [
        ("flth_capital", None, None, None),
        ("flth_rural", None, None, None),
    ]
    assert len(desk.views().restore()) == 2
    assert desk.read("flth_rural") == [(7, 1, JANUARY)] * 2 and desk.read(
        "flth_capital"
    ) == [(8, 2, JANUARY)]


def test_publish_reports_mismatch_when_view_differs_from_validation(desk, monkeypatch):
    monkeypatch.setattr(
        "basketwave.plans.filter_views.rule_condition", lambda rule: "true"
    )
    assert desk.publish({"flt_label": "Rural"}) == [("mismatch", 1)]
