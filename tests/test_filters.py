from datetime import date

import pytest

from basketwave import Calendar, FilterStore, market_kpis, position_kpis
from basketwave.operators.conditions import is_valid_condition
from basketwave.operators.filters import get_rule_members
from basketwave.operators.households import StaleFilterError
from basketwave.plans.filter_checks import check_conditions
from basketwave.queries.filters import filter_publish_condition, filter_refresh
from basketwave.sources.folders import save
from tests.compare import data_folder, get_physical_plan, run_sql
from tests.tables import purchases, rows_of, table, warehouse, weight

DAY = date(2023, 1, 1)


@pytest.fixture
def households(spark):
    records = [
        (1, "village", "3"),
        (1, "village", "3"),
        (2, "capital", "N/A"),
        (3, None, "40"),
    ]
    rows = [
        {"hhkey": hhkey, "dt_record": DAY, "community_size": size, "age_2": age}
        for hhkey, size, age in records
    ]
    return table(spark, "households", rows)


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: FilterStore(spark, str(tmp_path), ["shop"])


def requests(spark, *rows):
    defaults = {
        "client_schema": "shop",
        "rule_kind": "in",
        "attrs": ["community_size"],
        "vals": ["village"],
    }
    return table(
        spark,
        "filter_requests",
        [{"request_id": i, **defaults, **row} for i, row in enumerate(rows)],
    )


def test_thousands_of_rules_are_applied_in_one_scan(spark, households):
    templates = [
        {},
        {"rule_kind": "not_in", "vals": ["village"]},
        {"rule_kind": "range", "attrs": ["age_2"], "hi": 99},
    ]
    rules = [
        templates[n % 3] | {"vals": ["village", f"town {n}"], "lo": n % 50}
        for n in range(2400)
    ]
    members_df = get_rule_members(households, requests(spark, *rules))
    ages = [(1, 3), (1, 3), (3, 40)]
    expected = [
        [[1, 1], [2], [hhkey for hhkey, age in ages if age >= n % 50]][n % 3]
        for n in range(2400)
    ]
    assert rows_of(members_df, "request_id", "hhkey") == [
        (n, hhkey) for n, hhkeys in enumerate(expected) for hhkey in hhkeys
    ]
    assert "Exchange" not in get_physical_plan(members_df)


def test_members_are_empty_when_no_rule_is_valid(spark, households):
    members_df = get_rule_members(households, requests(spark, {"rule_kind": "like"}))
    assert members_df.dtypes == [
        ("request_id", "bigint"),
        ("hhkey", "bigint"),
        ("dt_year", "date"),
    ]
    assert members_df.collect() == []


def test_register_is_idempotent(spark, open_store):
    requests_df = requests(
        spark,
        {"flt_label": "New one"},
        {"flt_label": "Old", "id_flth": 40},
        {"flt_label": "NEW-ONE"},
    )
    assert rows_of(
        open_store().register(requests_df), "request_id", "status", "id_flt"
    ) == [
        (0, "created", 41),
        (1, "found", 40),
        (2, "found", 41),
    ]
    assert rows_of(open_store().register(requests_df), "status", "id_flt") == [
        ("found", 40),
        ("found", 41),
        ("found", 41),
    ]
    assert rows_of(open_store().catalogue.read()) == [
        (40, "Old", "shop", "flth_old", "/"),
        (41, "New one", "shop", "flth_new_one", "/"),
    ]


def test_publish_replaces_only_target_member_list(spark, open_store, households):
    initial_requests_df = requests(
        spark, {"flt_label": "Target"}, {"flt_label": "Rural"}
    )
    for _ in range(2):
        result_df = open_store().publish(initial_requests_df, households)
        assert rows_of(result_df, "status", "id_flt") == [
            ("published", 1),
            ("published", 2),
        ]
    rural_files = open_store().members("shop", "Rural").inputFiles()

    new_requests_df = requests(
        spark,
        {"flt_label": "target", "rule_kind": "not_in"},
        {"flt_label": "Rural", "vals": ["nowhere"]},
        {"flt_label": "Other", "client_schema": "stranger"},
        {"flt_label": "Other", "attrs": ["garden"]},
    )
    assert rows_of(
        open_store().publish(new_requests_df, households),
        "request_id",
        "status",
        "id_flt",
        "households",
    ) == [
        (0, "published", 1, 1),
        (1, "empty", None, 0),
        (2, "bad_client", None, 1),
        (3, "invalid_rule", None, None),
    ]
    store = open_store()
    assert rows_of(store.members("shop", "Target")) == [(1, 2, DAY)]
    assert rows_of(store.members("shop", "Rural")) == [(2, 1, DAY), (2, 1, DAY)]
    assert store.members("shop", "Rural").inputFiles() == rural_files
    assert store.catalogue.read().count() == 2
    with pytest.raises(KeyError, match="Other"):
        store.members("shop", "Other")


def test_publish_condition_replaces_same_name_filter_and_preserves_id(
    spark, open_store, households
):
    open_store().publish(
        requests(spark, {"flt_label": "Target", "id_flth": 8}), households
    )
    result_df = open_store().publish_condition(
        "shop", "TARGET", "community_size = 'capital' OR age_2 = '40'", households
    )
    assert rows_of(result_df) == [("shop", "flth_target", "published", 8, 2)]
    assert rows_of(open_store().members("shop", "Target")) == [(8, 2, DAY), (8, 3, DAY)]


@pytest.mark.parametrize(
    ("client", "condition", "status"),
    [
        ("shop", "garden = 'large'", "invalid_rule"),
        ("shop", "hhkey < 0", "empty"),
        ("stranger", "true", "bad_client"),
    ],
)
def test_rejected_condition_is_not_persisted(
    open_store, households, client, condition, status
):
    result_df = open_store().publish_condition(client, "Target", condition, households)
    assert rows_of(result_df, "status", "id_flt") == [(status, None)]
    assert open_store().catalogue.partitions == open_store().lists.partitions == []


def test_publish_reports_mismatch_when_stored_list_differs_from_validation(
    spark, open_store, households, monkeypatch
):
    store = open_store()
    original_replace = store.lists.replace
    monkeypatch.setattr(
        store.lists,
        "replace",
        lambda df, delivery: original_replace(df.limit(0), delivery=delivery),
    )
    assert rows_of(
        store.publish(requests(spark, {"flt_label": "Lost"}), households), "status"
    ) == [("mismatch",)]


def test_invalid_conditions_do_not_block_valid_conditions(spark, households, tmp_path):
    # Synthetic test data: conditions 3 to 10 are deliberately invalid.
    conditions = {
        1: "community_size = 'village'",
        2: "community_size = 'nowhere'",
        3: "community_size = = 1",
        4: "count(*) > 1",
        5: "hhkey",
        6: "age_2 > 10",
        7: "NULL",
        8: "community_size RLIKE '('",
        9: "hhkey / 0 > 1",
        10: "",
        11: "try_cast(age_2 AS int) > 10 -- adults",
    }
    stored_df = save(households, str(tmp_path / "households"))
    result_df = check_conditions(stored_df, conditions, str(tmp_path / "members"))
    invalid_rows = [(request_id, "invalid", None, None) for request_id in range(3, 11)]
    assert rows_of(result_df) == [
        (1, "ok", 1, 2),
        (2, "empty", 0, 0),
        *invalid_rows,
        (11, "ok", 1, 1),
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "members"))) == [
        (1, 1, DAY),
        (1, 1, DAY),
        (11, 3, DAY),
    ]


# Synthetic conditions that must be rejected without being executed.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "rand() < 0.5",
        "uuid() > 'a'",
        "reflect('java.lang.Math', 'abs', -1) = '1'",
        "`java_method`('java.lang.Math', 'abs', -1) = '1'",
        "try_reflect('java.lang.Math', 'abs', -1) = '1'",
        "IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1) = '1'",
        "dt_record < current_date",
        "dt_record < now()",
        "unix_timestamp() > 0",
        "dt_record < DATE 'today'",
        "dt_record < CAST('now' AS timestamp)",
        "current_user() = 'a'",
        "hhkey IN (SELECT 1)",
        "EXISTS (SELECT * FROM parquet.`/nowhere`)",
        "rank() OVER (ORDER BY hhkey) = 1",
        "max(hhkey) = 1",
        "hhkey = 1; SELECT 1",
        "hhkey = 1 AS name",
        "hhkey = 1) OR (true",
        "_metadata.file_size > 0",
    ],
)
def test_condition_must_depend_only_on_snapshot_row(households, text):
    assert not is_valid_condition(households, text)


def test_forbidden_keywords_are_allowed_in_literals_and_comments(households):
    condition = "Community_Size IN ('rand()', 'today', 'select;') OR exists(array(age_2), a -> a = '3')"
    assert is_valid_condition(households, f"{condition} /* reflect() */ -- now()")


def test_refresh_reflects_inserted_updated_and_deleted_snapshots(spark, open_store):
    def make_snapshots(*rows):
        return table(
            spark,
            "households",
            [
                dict(zip(("hhkey", "dt_record", "community_size", "age_2"), row))
                for row in rows
            ],
        )

    june = date(2023, 6, 1)
    initial_df = make_snapshots(
        (1, DAY, "village", "3"), (2, DAY, "village", "4"), (3, DAY, "capital", "40")
    )
    updated_df = make_snapshots(
        (1, DAY, "village", "3"), (2, DAY, "town", "4"), (4, june, "village", "N/A")
    )
    open_store().publish(requests(spark, {"flt_label": "Rural"}), initial_df)
    conditions = {
        "Capital": "community_size = 'capital'",
        "Adults": "int(age_2) > 17",
        "First": "hhkey = 1",
        "New": "hhkey = 4",
    }
    for label, condition in conditions.items():
        open_store().publish_condition("shop", label, condition, initial_df)

    tables = warehouse(
        spark,
        weights_monthly=[weight(4, june)],
        **purchases({"hhkey": 4, "movedate": june}),
    )

    def run_report(report_fn, label, **options):
        members_df = open_store().members("shop", label)
        return report_fn(
            tables,
            Calendar.rolling([june], [1]),
            panel=1,
            household_filter=members_df,
            **options,
        ).table

    with pytest.raises(StaleFilterError, match="2023-01-01"):
        run_report(position_kpis, "Rural")
    statuses = rows_of(open_store().refresh(updated_df), "id_flt", "status")
    assert statuses == [
        (1, "refreshed"),
        (2, "refreshed"),
        (3, "failed"),
        (4, "unchanged"),
    ]
    all_members_df = open_store().all_members()
    assert rows_of(all_members_df, "id_flt", "hhkey", "dt_year") == [
        (1, 1, DAY),
        (1, 4, june),
        (3, 3, DAY),
        (4, 1, DAY),
    ]
    assert rows_of(run_report(position_kpis, "Rural"), "value") == [(10,)]
    assert open_store().members("shop", "Capital").count() == 0
    with pytest.raises(StaleFilterError):
        run_report(market_kpis, "Adults", universe=tables["articles"])

    files = open_store().lists.read().inputFiles()
    assert {row.status for row in open_store().refresh(updated_df).collect()} == {
        "unchanged",
        "failed",
    }
    assert open_store().lists.read().inputFiles() == files


def test_published_and_refreshed_conditions_match_reference_engine(spark):
    folder = data_folder("sf0.01")
    conditions = {
        row["request_id"]: row["condition"]
        for row in run_sql("FROM filter_conditions", folder).to_pylist()
    }
    results = filter_publish_condition(spark, folder).collect()
    refreshed_counts = {
        row[:2]: row[2]
        for row in filter_refresh(spark, folder)
        .groupBy("client_schema", "flt_name")
        .count()
        .collect()
    }
    assert (
        len(results) == len(conditions)
        and sum(row.status == "published" for row in results) > 10
    )
    for row in results:
        if row.status != "invalid_rule":
            from_where_sql = f"FROM households WHERE {conditions[row.request_id]}"
            sql = f"SELECT count(DISTINCT hhkey), count(*), min(year(dt_record)) {from_where_sql}"
            household_count, snapshot_count, min_year = (
                run_sql(sql, folder).to_pylist()[0].values()
            )
            assert (row.households, row.snapshots) == (household_count, snapshot_count)
        if row.status == "published":
            assert refreshed_counts.get((row.client_schema, row.flt_name)) == (
                snapshot_count if min_year < 2024 else None
            )


def test_refresh_writes_member_lists_without_rescanning_snapshots(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        {"hhkey": 1, "dt_record": DAY, "community_size": "village", "age_2": "3"}
    ]
    new_rows = [
        {"hhkey": 2, "dt_record": DAY, "community_size": "village", "age_2": "N/A"}
    ] * 2
    rule = {"rule_kind": "in", "attrs": ["community_size"], "vals": ["village"]}
    requests_df = table(
        spark,
        "filter_requests",
        [{"request_id": 1, "client_schema": "shop", "flt_label": "A", **rule}],
    )
    store = FilterStore(spark, str(tmp_path / "store"), ["shop"])
    households_df = table(spark, "households", initial_rows)
    store.publish(requests_df, households_df)
    store.publish_condition("shop", "B", "community_size = 'village'", households_df)
    store.publish_condition("shop", "C", "CAST(age_2 AS int) = 3", households_df)
    table(spark, "households", initial_rows + new_rows).write.parquet(
        str(tmp_path / "snapshots")
    )
    snapshots_df = spark.read.parquet(str(tmp_path / "snapshots"))
    input_files = []
    original_replace = store.lists.replace

    def replace_spy(df, *partitions):
        input_files.extend(df.inputFiles())
        original_replace(df, *partitions)

    monkeypatch.setattr(store.lists, "replace", replace_spy)
    assert rows_of(store.refresh(snapshots_df), "id_flt", "status") == [
        (1, "refreshed"),
        (2, "refreshed"),
        (3, "failed"),
    ]
    assert input_files and set(input_files).isdisjoint(snapshots_df.inputFiles())
    assert rows_of(store.all_members(), "id_flt", "hhkey") == [
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 2),
        (3, 1),
    ]
