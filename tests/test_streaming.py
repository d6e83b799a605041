"""Check that streaming jobs stay correct with out-of-order input and failures between table commits."""

import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from basketwave import Calendar, position_kpis
from basketwave.sources.folders import Location
from basketwave.streaming.exports import ExportIngestJob, _make_file_listing_source
from basketwave.streaming.households import FilterMembers
from basketwave.streaming.job import read_table_stream
from basketwave.streaming.purchases import CompensatedPurchases, RepeatBuyers, Trips
from basketwave.streaming.reports import MonthlyVolumes, QuarterlyKpis
from tests.compare import assert_same_rows
from tests.tables import make_arrow_table, purchases, rows_of, table, warehouse, weight

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
MAY = date(2023, 5, 1)

ITEMS = purchases(
    {"hhkey": 1, "movedate": MAY, "loaded_at": datetime(2023, 5, 2)},
    {
        "hhkey": 1,
        "movedate": FEBRUARY,
        "loaded_at": datetime(2023, 2, 2),
        "id_shop": None,
    },
    {
        "hhkey": 1,
        "movedate": FEBRUARY,
        "loaded_at": datetime(2023, 9, 9),
        "id_shop": None,
        "rwcompen": 3.0,
    },
    {
        "hhkey": 1,
        "movedate": JANUARY,
        "loaded_at": datetime(2023, 9, 9),
        "valuetot": None,
        "id_rec": 1,
    },
    {"hhkey": 2, "movedate": JANUARY, "loaded_at": datetime(2023, 1, 2)},
    {"hhkey": 2, "movedate": JANUARY, "loaded_at": datetime(2023, 9, 9), "id_shop": 2},
)
# The second batch contains a duplicate item, a new item for an existing trip, and late-arriving purchases.
FIRST, SECOND = (
    [ITEMS["movements"][i] for i in indices] for indices in ((0, 1, 4), (1, 2, 3, 5))
)


class Inbox:
    def __init__(self, spark, folder, name):
        self._name, self._folder = name, folder / name
        self._folder.mkdir()
        self.stream = read_table_stream(spark, name, str(self._folder))

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self._name, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def tables(spark):
    weights = [
        weight(hhkey, month)
        for hhkey in (1, 2, 3)
        for month in (JANUARY, FEBRUARY, MAY)
    ]
    return warehouse(
        spark, weights_monthly=weights, **ITEMS | {"movements": FIRST + SECOND}
    )


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Fail a job right after its first table commit, then finish the batch with a new job instance."""
    move_to = Location.move_to

    def move_then_fail(source, target):
        move_to(source, target)
        if "/index/" in target.path or "/batch=" in target.path:
            raise OSError("stopped")

    def run(make_job, stream):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                make_job().catch_up(stream)
        make_job().catch_up(stream)
        return make_job().result()

    return run


@pytest.fixture
def replay(spark, tmp_path, stop_and_resume):
    """Run a job on two batches, failing and resuming during the second, and return the result after each."""

    def run(make_job, name="movements", first_batch=FIRST, second_batch=SECOND):
        inbox = Inbox(spark, tmp_path, name)
        inbox.deliver(first_batch)
        make_job().catch_up(inbox.stream)
        initial_df = make_job().result()
        inbox.deliver(second_batch)
        return initial_df, stop_and_resume(make_job, inbox.stream)

    return run


def test_trips_include_late_items_and_ignore_duplicates(spark, folder, replay):
    _, trips = replay(lambda: Trips(spark, folder))
    assert rows_of(trips) == [
        (1, JANUARY, 1, 1, None, 1, datetime(2023, 9, 9)),
        (1, FEBRUARY, None, 2, 20, 2, datetime(2023, 9, 9)),
        (1, MAY, 1, 1, 10, 1, datetime(2023, 5, 2)),
        (2, JANUARY, 1, 1, 10, 1, datetime(2023, 1, 2)),
        (2, JANUARY, 2, 1, 10, 1, datetime(2023, 9, 9)),
    ]


def test_late_trip_backdates_first_and_repeat_dates(tables, folder, replay):
    initial_df, updated_df = replay(
        lambda: RepeatBuyers(tables["axis_movement"], folder)
    )
    columns = ("hhkey", "n_trips", "first_date", "repeat_date", "last_date")
    assert rows_of(initial_df, *columns) == [
        (1, 2, FEBRUARY, MAY, MAY),
        (2, 1, JANUARY, None, JANUARY),
    ]
    assert rows_of(updated_df, *columns) == [
        (1, 3, JANUARY, FEBRUARY, MAY),
        (2, 2, JANUARY, JANUARY, JANUARY),
    ]


def test_late_purchases_are_aggregated_by_purchase_month(tables, folder, replay):
    initial_df, updated_df = replay(lambda: MonthlyVolumes(tables, folder, panel=1))
    assert rows_of(updated_df, "month_start", "n_lines", "value") == [
        (JANUARY, 3, 20),
        (FEBRUARY, 3, 50),
        (MAY, 1, 10),
    ]
    (unchanged_file,) = set(initial_df.inputFiles()) & set(updated_df.inputFiles())
    assert str(MAY) in unchanged_file


def test_quarterly_kpis_match_batch_run_without_rewriting_unaffected_quarters(
    tables, folder, replay
):
    initial_df, updated_df = replay(lambda: QuarterlyKpis(tables, folder, panel=1))
    assert_same_rows(
        updated_df,
        position_kpis(tables, Calendar.every(3), panel=1).table.drop(
            "id_panel", "duration"
        ),
    )
    (unchanged_file,) = set(initial_df.inputFiles()) & set(updated_df.inputFiles())
    assert "2023-06-01" in unchanged_file


def test_filter_membership_uses_only_latest_snapshots(spark, folder, replay):
    rule = {
        "request_id": 7,
        "rule_kind": "in",
        "attrs": ["community_size"],
        "vals": ["village"],
    }

    def make_snapshots(*rows):
        return [
            {"hhkey": hhkey, "dt_record": day, "community_size": size}
            for hhkey, day, size in rows
        ]

    first_batch = make_snapshots(
        (1, JANUARY, "village"),
        (2, MAY, "capital"),
        (3, JANUARY, "village"),
        (4, MAY, "village"),
    )
    second_batch = make_snapshots(
        (1, MAY, "capital"),
        (2, JANUARY, "village"),
        (3, MAY, "village"),
        (4, MAY, "capital"),
    )
    requests = table(spark, "filter_requests", [rule])
    _, members = replay(
        lambda: FilterMembers(requests, folder), "households", first_batch, second_batch
    )
    assert rows_of(members) == [(7, 3, MAY), (7, 4, MAY)]


def test_purchases_join_panel_rows_regardless_of_arrival_order(
    spark, tmp_path, folder, stop_and_resume
):
    movements_inbox = Inbox(spark, tmp_path, "movements")
    panel_inbox = Inbox(spark, tmp_path, "movement_panel")
    stream = CompensatedPurchases.both(
        movements_inbox.stream, panel_inbox.stream, panel=1
    )
    early_item, unmatched_item, late_item, _, panel_only_item, _ = ITEMS["movements"]
    movements_inbox.deliver([early_item, unmatched_item])
    panel_inbox.deliver([late_item, panel_only_item, {**unmatched_item, "id_panel": 2}])
    CompensatedPurchases(spark, folder).catch_up(stream)
    movements_inbox.deliver([late_item])
    panel_inbox.deliver([early_item, {**early_item, "rwcompen": None}])
    joined_df = stop_and_resume(lambda: CompensatedPurchases(spark, folder), stream)
    assert rows_of(joined_df, "id_rec", "compensated_value", "matched") == [
        (0, None, True),
        (0, 10, True),
        (1, None, False),
        (2, 30, True),
    ]


def test_duplicate_join_keys_fan_out_across_batches(spark, tmp_path, folder):
    item = ITEMS["movements"][0]
    batches = (
        ([item], [item, {**item, "rwcompen": 2.0}]),
        ([item, item], []),
        ([], [item]),
    )
    inboxes = Inbox(spark, tmp_path, "movements"), Inbox(
        spark, tmp_path, "movement_panel"
    )
    job = CompensatedPurchases(spark, folder)
    for batch in batches:
        for inbox, rows in zip(inboxes, batch):
            inbox.deliver(rows)
        job.catch_up(job.both(*(inbox.stream for inbox in inboxes), panel=1))
    assert rows_of(job.result(), "compensated_value") == [(10,)] * 6 + [(20,)] * 3


def test_each_export_file_is_ingested_once_using_its_own_header(
    spark, tmp_path, folder, stop_and_resume
):
    input_dir = tmp_path / "inbox"
    (input_dir / "old").mkdir(parents=True)

    def make_job():
        return ExportIngestJob(spark, str(input_dir), folder, ["id_shop", "value"])

    (input_dir / "a__all shops.csv").write_text("id_shop,value\n1,2\n")
    make_job().catch_up(make_job().arrivals())
    (input_dir / "b__clean.csv").write_text("value,note\n3,x\n")
    (input_dir / "old" / "a__all shops.csv").write_text("id_shop,value\n9,9\n")
    (input_dir / "_a__x.csv").write_text('value,note\n4,"two\nlines"\n')
    ingested_df = stop_and_resume(make_job, make_job().arrivals())
    assert ingested_df.columns == ["hh_filter", "id_shop", "value", "note"]
    expected = [
        ("all shops.csv", 1, 2, None),
        ("clean.csv", None, 3, "x"),
        ("x.csv", None, 4, "two\nlines"),
    ]
    assert rows_of(ingested_df) == expected

    (input_dir / ".b__y.csv").write_text("value\n5\n")
    for _ in range(2):
        make_job().catch_up(make_job().arrivals())
    assert rows_of(make_job().result()) == [*expected, ("y.csv", None, 5, None)]


def test_file_listing_source_unpickles_without_basketwave_installed():
    script = "import pickle, sys; sys.modules['basketwave'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(_make_file_listing_source()),
        check=True,
    )


@pytest.mark.parametrize("kind", ["trips", "repeat buyers", "pairs", "members"])
def test_small_batch_updates_large_table_incrementally(spark, tmp_path, folder, kind):
    items = purchases(
        *(
            {"hhkey": n % 2000, "movedate": JANUARY, "id_shop": n // 2001}
            for n in range(2003)
        )
    )
    rows = [
        row | {"dt_record": MAY if row["id_rec"] >= 2000 else JANUARY, "age_2": "3"}
        for row in items["movements"]
    ]
    rule = {"request_id": 7, "rule_kind": "in", "attrs": ["age_2"], "vals": ["3"]}
    job = {
        "trips": lambda: Trips(spark, folder),
        "repeat buyers": lambda: RepeatBuyers(
            table(spark, "axis_movement", rows), folder
        ),
        "pairs": lambda: CompensatedPurchases(spark, folder),
        "members": lambda: FilterMembers(
            table(spark, "filter_requests", [rule]), folder
        ),
    }[kind]()
    table_names = {
        "pairs": ["movements", "movement_panel"],
        "members": ["households"],
    }.get(kind, ["movements"])
    inboxes = [Inbox(spark, tmp_path, name) for name in table_names]
    streams = [inbox.stream for inbox in inboxes]
    assert job.result().isEmpty()
    for batch in (rows[:2000], rows[2000:]):
        for inbox in inboxes:
            inbox.deliver(batch)
        job.catch_up(job.both(*streams, panel=1) if kind == "pairs" else streams[0])
    rows_written = dict(job.changes().groupBy("batch").count().collect())
    # One of the three late items belongs to an existing trip, so it does not update a buyer row.
    assert rows_written[0] >= 2000 and rows_written[1] == {
        "repeat buyers": 2,
        "members": 6,
    }.get(kind, 3)


def test_monthly_line_counts_include_purchases_without_panel_match(
    spark, tmp_path, folder
):
    items = purchases(
        *({"hhkey": 1, "movedate": day} for day in (JANUARY, JANUARY, FEBRUARY))
    )
    matched_row, other_panel_row, _ = items["movement_panel"]
    items["movement_panel"] = [matched_row, other_panel_row | {"id_panel": 2}]
    tables = warehouse(
        spark, weights_monthly=[weight(1, JANUARY), weight(1, FEBRUARY)], **items
    )
    inbox = Inbox(spark, tmp_path, "movements")
    job = MonthlyVolumes(tables, folder, panel=1)
    inbox.deliver(items["movements"])
    job.catch_up(inbox.stream)
    assert rows_of(job.result(), "month_start", "n_lines", "value") == [
        (JANUARY, 2, 10),
        (FEBRUARY, 1, None),
    ]


def test_purchase_join_uses_no_state_store_and_applies_late_weight_incrementally(
    spark, tmp_path, folder, rows_per_task
):
    rows_per_task(200)
    rows = purchases(*({"hhkey": n, "movedate": JANUARY} for n in range(1000)))[
        "movements"
    ]
    movements_inbox = Inbox(spark, tmp_path, "movements")
    panel_inbox = Inbox(spark, tmp_path, "movement_panel")
    recomputed_counts = []

    class CompensatedPurchasesSpy(CompensatedPurchases):
        def updates(self, entries, workload):
            recomputed_counts.append(entries.count())
            return super().updates(entries, workload)

    job = CompensatedPurchasesSpy(spark, folder)
    movements_inbox.deliver(rows)
    for weights in (rows[1:], [rows[1] | {"rwcompen": 2.0}]):
        panel_inbox.deliver(weights)
        job.catch_up(job.both(movements_inbox.stream, panel_inbox.stream, panel=1))
    assert not Path(folder, "checkpoint", "state").exists()
    assert recomputed_counts[0] == 1999 and 3 <= recomputed_counts[1] < 100
    expected = [(0, None), (1, 10), (1, 20), *((n, 10) for n in range(2, 1000))]
    assert rows_of(job.result(), "id_rec", "compensated_value") == expected


def test_resume_fails_if_results_exist_without_history(spark, folder):
    Path(folder, "changes", "batch=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="use a new folder"):
        CompensatedPurchases(spark, folder).apply(spark.range(0), "batch-1")


def test_repeat_buyers_use_no_state_store(spark, tmp_path, folder, rows_per_task):
    rows_per_task(20)
    visits = (JANUARY, None), (JANUARY, None), (FEBRUARY, 1), (FEBRUARY, 2), (MAY, 1)
    items = (
        {"hhkey": n, "movedate": day, "id_shop": shop}
        for day, shop in visits
        for n in range(50)
    )
    rows = purchases(*items)["movements"]
    inbox = Inbox(spark, tmp_path, "movements")
    job = RepeatBuyers(table(spark, "axis_movement", rows), folder)
    for batch in (rows[50:], rows[:50]):
        inbox.deliver(batch)
        job.catch_up(inbox.stream)
    assert not Path(folder, "checkpoint", "state").exists()
    buyers = rows_of(
        job.changes(),
        "hhkey",
        "n_trips",
        "first_date",
        "repeat_date",
        "last_date",
        "batch",
    )
    assert buyers == [(n, 4, JANUARY, FEBRUARY, MAY, 0) for n in range(50)]


def test_trips_use_no_state_store_and_keep_first_occurrence_of_duplicates(
    spark, tmp_path, folder, rows_per_task
):
    rows_per_task(20)
    loaded_at = datetime(2023, 1, 2)
    rows = purchases(
        *(
            {"hhkey": n % 100, "movedate": JANUARY, "loaded_at": loaded_at}
            for n in range(200)
        )
    )["movements"]
    inbox = Inbox(spark, tmp_path, "movements")
    job = Trips(spark, folder)
    for batch in (
        rows,
        [],
        [row | {"loaded_at": datetime(2023, 9, 9)} for row in rows],
    ):
        inbox.deliver(batch)
        job.catch_up(inbox.stream)
    job.apply(table(spark, "movements", rows), "batch-0")
    assert not Path(folder, "checkpoint", "state").exists()
    trips = rows_of(job.changes(), "hhkey", "n_items", "last_loaded_at", "batch")
    assert trips == [(n, 2, loaded_at, 0) for n in range(100)]
