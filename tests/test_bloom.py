from datetime import date

import pytest
from pyspark.sql import functions as F

from basketwave import Calendar, Period, Warehouse, position_kpis
from basketwave.operators.axes import get_position_purchases
from basketwave.operators.bloom import BloomFilter
from basketwave.operators.lines import build_projected_lines
from tests.compare import assert_same_rows, data_folder, get_shuffle_stats

KEYS = ["id_rec", "movedate"]


@pytest.fixture
def rows(spark):
    return spark.range(100_000).selectExpr(
        "id", "id % 1000 AS id_rec", "DATE'2023-01-01' + int(id / 1000) AS movedate"
    )


@pytest.mark.parametrize(("max_blocks", "strays"), [(1 << 20, 0.04), (100, 0.5)])
def test_no_false_negatives_and_bounded_false_positive_rate(rows, max_blocks, strays):
    bloom = BloomFilter.of(rows.filter("id % 10 = 3"), KEYS, max_blocks)
    match_counts = dict(
        bloom.sift(rows)
        .selectExpr("id % 10 = 3 AS listed")
        .groupBy("listed")
        .count()
        .collect()
    )
    assert match_counts[True] == 10_000 and match_counts[False] < strays * 90_000
    assert bloom.blocks.count() <= min(max_blocks, 313)


def test_filter_is_noop_with_too_many_keys_and_rejects_all_with_no_keys(rows):
    assert BloomFilter.of(rows, KEYS, max_blocks=100).sift(rows) is rows
    assert BloomFilter.of(rows.filter("id < 0"), KEYS).sift(rows).isEmpty()


def test_duplicate_keys_do_not_saturate_filter(rows):
    positions = rows.filter("id % 50 = 3").withColumn(
        "position", F.expr("explode(sequence(1, 20))")
    )
    duplicates = rows.filter("id = 3").withColumn(
        "position", F.expr("explode(array_repeat(1, 20000))")
    )
    bloom = BloomFilter.of(positions.union(duplicates), KEYS, max_blocks=100)
    match_counts = dict(
        bloom.sift(rows)
        .selectExpr("id % 50 = 3 AS listed")
        .groupBy("listed")
        .count()
        .collect()
    )
    assert (
        match_counts[True] == 2000
        and match_counts[False] < 0.06 * 98_000
        and bloom.size <= 100
    )


def test_probe_keys_are_cast_to_filter_key_types(rows):
    int_keys_df = rows.selectExpr("int(id_rec) AS id_rec", "movedate").limit(500)
    assert BloomFilter.of(rows, KEYS).sift(int_keys_df).count() == 500


def get_purchase_shuffle_bytes(df):
    return sum(sum(sizes) for keys, sizes in get_shuffle_stats(df) if keys[:2] == KEYS)


def test_filter_reduces_purchase_shuffle_for_single_brand(spark, monkeypatch):
    tables = Warehouse.from_folder(spark, data_folder("sf0.01"))
    year = Calendar.of(Period(date(2023, 12, 1), 12))
    with_bloom = position_kpis(tables, year, panel=1, positions=[101]).table
    monkeypatch.setattr(BloomFilter, "sift", lambda bloom, rows: rows)
    without_bloom = position_kpis(tables, year, panel=1, positions=[101]).table
    assert_same_rows(with_bloom, without_bloom)
    assert (
        0
        < get_purchase_shuffle_bytes(with_bloom)
        < 0.3 * get_purchase_shuffle_bytes(without_bloom)
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda tables: build_projected_lines(tables, 1, uncompensated=True),
        lambda tables: get_position_purchases(
            tables["movements"], tables["axis_movement"]
        ),
    ],
    ids=["lines", "purchases"],
)
def test_filter_reduces_purchase_shuffle_for_single_category(spark, monkeypatch, job):
    tables = Warehouse.from_folder(spark, data_folder("sf0.01"))
    tables = tables.replacing(
        axis_movement=tables["axis_movement"].filter("id_axis = 11")
    )
    with_bloom = job(tables)
    monkeypatch.setattr(BloomFilter, "sift", lambda bloom, rows: rows)
    without_bloom = job(tables)
    assert_same_rows(with_bloom, without_bloom)
    assert (
        0
        < get_purchase_shuffle_bytes(with_bloom)
        < 0.5 * get_purchase_shuffle_bytes(without_bloom)
    )


def test_left_join_keeps_purchases_without_axis_match(rows):
    axis = rows.filter("id < 10").selectExpr(
        *KEYS, "1 AS id_axis", "1 AS position_number"
    )
    assert get_position_purchases(rows, axis, "left").count() == 100_000
