from pathlib import Path
from types import SimpleNamespace

import pytest

from basketwave import Warehouse
from basketwave.sources.folders import Location, save, new_scratch_path
from basketwave.sources.schemas import MissingColumnsError
from basketwave.sources.stored_table import StoredTable
from tests.tables import rows_of


def test_rejects_table_missing_required_column(spark, tmp_path):
    spark.sql("SELECT 1 AS id_panel").write.parquet(str(tmp_path / "panels.parquet"))
    with pytest.raises(
        MissingColumnsError, match="table panels lacks the column.* projectc"
    ):
        Warehouse.from_folder(spark, str(tmp_path))["panels"]


def test_catalog_tables_are_cast_to_declared_schema(spark):
    spark.sql(
        "SELECT 'x' AS note, 2.5 AS projectc, 1 AS id_panel"
    ).createOrReplaceGlobalTempView("panels")
    panels = Warehouse.from_catalog(spark, "global_temp")["panels"]
    assert panels.dtypes == [("id_panel", "bigint"), ("projectc", "double")]


def test_households_table_preserves_extra_columns(spark, tmp_path):
    households = spark.sql(
        "SELECT 1 AS hhkey, DATE'2023-01-01' AS dt_record, 'large' AS `Garden size`"
    )
    tables = Warehouse.from_folder(spark, str(tmp_path)).replacing(
        households=households
    )
    assert tables["households"].columns == ["hhkey", "dt_record", "Garden size"]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_save_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save(spark.range(1), str(tmp_path))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), "key string, amount int", "key")


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t(key, amount)")


def test_replace_preserves_other_partitions_and_existing_snapshots(open_table, rows):
    table = open_table()
    assert table.read().collect() == []
    table.append(rows("('a', 1), ('b/c: d', 2), ('e', 3)"))
    snapshot_df = table.read()
    table.replace(rows("('a', 10)"), partitions=["e"])
    assert rows_of(open_table().read()) == [("a", 10), ("b/c: d", 2)]
    assert rows_of(table.read(["b/c: d", "unknown"])) == [("b/c: d", 2)]
    assert rows_of(snapshot_df) == [("a", 1), ("b/c: d", 2), ("e", 3)]
    assert [Path(path).name for path in table.unused_folders()] == ["part=a", "part=e"]


def test_append_is_idempotent_per_batch_id(open_table, rows):
    for batch_id, values in (
        ("monday", "('a', 1)"),
        ("tuesday", "('a', 2)"),
        ("monday", "('a', 1)"),
    ):
        open_table().append(rows(values), batch_id)
    assert rows_of(open_table().read()) == [("a", 1), ("a", 2)]
    assert rows_of(open_table().rows_of("monday")) == [("a", 1)]
    assert rows_of(open_table().rows_of("tuesday")) == [("a", 2)]


def test_read_partitioned_combines_partitions_across_commits(open_table, rows):
    open_table().append(rows("('a', 1), ('b', 2)"), "day/1")
    open_table().append(rows("('a', 3)"), "day/2")
    open_table().replace(rows("('b', 4)"))
    assert rows_of(open_table().read_partitioned("place", "string")) == [
        ("a", 1, "a"),
        ("a", 3, "a"),
        ("b", 4, "b"),
    ]


def test_interrupted_write_is_not_visible_to_readers(open_table, rows, monkeypatch):
    def fail_move(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_to", fail_move)
        with pytest.raises(OSError, match="stopped"):
            open_table().append(rows("('a', 1)"), "monday")
    assert open_table().read().collect() == []
    open_table().append(rows("('a', 1)"), "monday")
    assert rows_of(open_table().read()) == [("a", 1)]


def test_open_rejects_partitioning_mismatch(spark, open_table, rows, tmp_path):
    open_table().append(rows("('a', 1)"))
    with pytest.raises(ValueError, match="partitioned by key"):
        StoredTable(spark, str(tmp_path), "key string, amount int", "amount")


def test_open_rejects_schema_mismatch(spark, open_table, rows, tmp_path):
    open_table().append(rows("('a', 1)"))
    with pytest.raises(ValueError, match="other columns: key, amount"):
        StoredTable(spark, str(tmp_path), "key string, total int", "key")


def test_second_concurrent_writer_fails(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows("('a', 1)"))
    with pytest.raises(FileExistsError):
        second_writer.append(rows("('b', 2)"))
    assert rows_of(open_table().read()) == [("a", 1)]
