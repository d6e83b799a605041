"""Tests for splitting CSV files at record boundaries, using synthetic files that cover quoting edge cases."""

import csv
import gzip
import io
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketwave.sources import csv_folder, csv_splits
from basketwave.sources.csv_folder import (
    FILE,
    CsvFiles,
    union_csv_by_name,
    load_household_lists,
)
from basketwave.sources.csv_splits import FileSplit
from tests.tables import rows_of

QUOTED_FIELD = st.text('a,"\n\r', max_size=12).map(
    lambda text: '"' + text.replace('"', '""') + '"'
)
UNQUOTED_FIELD = st.text('a" é', max_size=4).filter(
    lambda text: not text.startswith('"')
)
RECORD = st.builds(
    lambda fields, eol: ",".join(fields) + eol,
    st.lists(QUOTED_FIELD | UNQUOTED_FIELD),
    st.sampled_from(["\n", "\r\n"]),
)


def cut(content, max_bytes):
    raw_splits = csv_splits.split_file("f", len(content), max_bytes)
    return csv_splits.align_splits_to_records(
        "f",
        len(content),
        [csv_splits.probe_split(io.BytesIO(content), split) for split in raw_splits],
    )


@examples(max_examples=500, deadline=None, database=None)
@given(
    st.lists(RECORD, min_size=1),
    st.integers(1, 40),
    st.sampled_from([3, 1000]),
    st.booleans(),
    st.booleans(),
)
def test_splits_align_to_first_record_start_in_byte_range(
    records, max_bytes, block_bytes, has_bom, truncated
):
    encoded = [
        record.encode() for record in ["\ufeff" * has_bom + records[0], *records[1:]]
    ]
    content = b"".join(encoded)[: -1 if truncated else None]
    record_starts = list(accumulate(map(len, encoded), initial=0))
    raw_splits = csv_splits.split_file("f", len(content), max_bytes)
    expected_starts = (
        next(
            (start for start in record_starts if split.start <= start < split.end), None
        )
        for split in raw_splits
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_splits, "_BLOCK_BYTES", block_bytes)
        splits = cut(content, max_bytes)
    assert [split.start for split in splits] == [
        start for start in expected_starts if start is not None
    ]
    assert b"".join(content[split.start : split.end] for split in splits) == content


def test_splits_are_assigned_by_size_and_compressed_files_are_not_split():
    megabyte = 1 << 20
    splits = csv_splits.split_file("large.csv", 1000 * megabyte, 100 * megabyte)
    splits += [FileSplit(f"{n}.csv", 0, (1 + n % 9) * megabyte) for n in range(200)]
    bytes_per_task = Counter()
    for task, split in csv_splits.assign_splits_to_tasks(splits, 100 * megabyte):
        bytes_per_task[task] += split.end - split.start
    assert max(bytes_per_task.values()) <= 100 * megabyte and len(bytes_per_task) <= 22
    assert csv_splits.split_file("large.csv.gz", 1000, 10) == [
        FileSplit("large.csv.gz", 0, 1000)
    ]


def test_large_file_with_record_like_multiline_fields_is_read_in_parallel(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "40000"})
    notes = ["plain", 'say "hi"', "1,x\n2,y\n", '"\n3,"', "é\r\n", "7,inner\n" * 20]
    rows = [
        (n, "4,huge\n" * 15_000 if n == 2500 else notes[n % len(notes)])
        for n in range(5000)
    ]
    with open(tmp_path / "_large.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("id", "two\nlines"), *rows])
    (tmp_path / "small.csv").write_text('"two\nlines",id\n5" tin,-1')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"id\n-2\n"))
    (tmp_path / "empty.csv").touch()

    combined_df = union_csv_by_name(spark, str(tmp_path), {"id": "bigint"})
    assert rows_of(combined_df.drop(FILE)) == [(-2, None), (-1, '5" tin'), *rows]
    partition_counts = (
        combined_df.filter(F.col(FILE) == "_large.csv")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) >= 5
        and max(row["count"] for row in partition_counts) < 1500
    )


def test_driver_and_distributed_scans_find_same_layouts_for_small_files(
    spark, tmp_path, monkeypatch
):
    contents = {
        "b.csv": "x,y\n1,2\n",
        "_a.csv": "x,y\n",
        "c.csv": '\ufeff"y\nz",x\n3,4',
        "blank.csv": "\n",
        "none": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"x\n5\n"))
    with monkeypatch.context() as patch:
        patch.delattr(CsvFiles, "_map")
        driver_scan = CsvFiles(spark, str(tmp_path))
    monkeypatch.setattr(csv_folder, "_FEW_FILES", 0)
    distributed_scan = CsvFiles(spark, str(tmp_path))
    expected = [
        ("_a.csv", ["x", "y"]),
        ("blank.csv", []),
        ("c.csv", ["y\nz", "x"]),
        ("d.csv.gz", ["x"]),
    ]
    assert (
        list(driver_scan.layouts.items())
        == list(distributed_scan.layouts.items())
        == expected
    )
    assert driver_scan.pieces == distributed_scan.pieces


def test_large_household_list_is_split_without_missing_or_duplicate_rows(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "30000"})
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / ".all.csv").write_text(
        "\n\nkey\n" + "\n".join(map(str, range(20_000)))
    )
    households_df = load_household_lists(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert rows_of(households_df, "hh") == [(n,) for n in range(20_000)]
    assert len(households_df.inputFiles()) == 4
