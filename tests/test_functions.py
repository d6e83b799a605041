"""Tests for column expressions. The misspelled and unparseable inputs are synthetic."""

import math
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketwave.functions.dates import months_spanned
from basketwave.functions.nbd import (
    compute_corrected_buyers,
    select_correction_branch,
    extrapolate_penetration,
    fit_shape,
)
from basketwave.functions.text import (
    parse_age_in_months_sql,
    parse_number,
    extract_export_filter,
    normalize_filter_name,
    quote_sql_string,
)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    return dict(map(tuple, df.select("text", column_fn(F.col("text"))).collect()))


def test_parse_number_accepts_only_decimal_strings(spark):
    expected = {" 0.75 ": 0.75, "2.5e-1": 0.25, "-.5": -0.5, "+3.": 3.0, "02": 2.0}
    expected |= dict.fromkeys(
        ["N/A", "", "1,5", "NaN", "Infinity", "1d", "0x1p3", "3\n", "\t3", None]
    )
    assert evaluate(spark, parse_number, list(expected)) == expected


def test_parse_age_in_months_requires_exact_format(spark):
    expected = {"07 monthes": 7, "00 monthes": 0, "120 monthes": 120}
    expected |= dict.fromkeys(
        ["7 monthes", "007 monthes", "07 months", "07 monthes ", "N/A", None]
    )
    assert (
        evaluate(
            spark, lambda _: F.expr(parse_age_in_months_sql("text")), list(expected)
        )
        == expected
    )


def test_filter_names_keep_only_ascii_letters_and_digits(spark):
    expected = {
        "Town & city": "flth_town_city",
        " Babies 12-18!": "flth__babies_12_18_",
    }
    expected |= {"Север": "flth__", "": "flth_"}
    assert evaluate(spark, normalize_filter_name, list(expected)) == expected


def test_extract_export_filter_returns_filename_suffix(spark):
    expected = {"kpi__2023__urban.csv": "urban.csv", "plain.csv": "plain.csv"}
    assert evaluate(spark, extract_export_filter, list(expected)) == expected


def test_strings_round_trip_as_sql_literals(spark):
    values = [
        "O'Hara",
        "back\\slash",
        "\\u0041",
        "${spark.app.name}",
        "two\nlines",
        "%_",
        "Край",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(quote_sql_string, values)).first())
        == values
    )


def test_months_spanned_crosses_year_boundary(spark):
    (months,) = (
        spark.range(1)
        .select(months_spanned(F.lit(date(2022, 12, 31)), F.lit(date(2023, 2, 1))))
        .first()
    )
    assert months == [date(2022, 12, 1), date(2023, 1, 1), date(2023, 2, 1)]


def test_nbd_shape_is_recovered_across_orders_of_magnitude(spark):
    cases = [
        {"k": k, "m": m, "reached": -math.expm1(-k * math.log1p(m / k))}
        for k, m in product([1e-9, 1e-4, 0.02, 0.5, 3, 40, 99], [1e-3, 0.1, 1, 12])
    ]
    fitted_df = spark.createDataFrame(pa.Table.from_pylist(cases)).select(
        "*",
        fit_shape("reached", "m").alias("fitted"),
        extrapolate_penetration("reached", "m", "m").alias("again"),
    )
    for row in fitted_df.collect():
        assert row.fitted == pytest.approx(row.k, rel=1e-7)
        assert row.again == pytest.approx(row.reached, rel=1e-12)


def test_buyer_correction_branches(spark):
    # With k = 1, penetration is 1/2 at a mean of one trip per household and 2/3 at a mean of two.
    expected = {
        (50.0, 100.0, 200.0, 100.0): ("nbd", 200 / 3),
        (50.0, 69.4, 100.0, 100.0): ("nbd", 100 * (1 - 1.01**-100)),
        (50.0, 50.0, 150.0, 100.0): ("ratio", 150.0),
        (100.0, 300.0, 400.0, 100.0): ("cap", 100.0),
        (120.0, 300.0, 400.0, 100.0): ("cap", 100.0),
        (0.0, 5.0, 5.0, 100.0): ("zero", 0.0),
        (5.0, 0.0, 5.0, 100.0): ("zero", 0.0),
        (5.0, 5.0, None, 100.0): (None, None),
        (-5.0, 5.0, 5.0, 100.0): (None, None),
        (0.0, 0.0, 0.0, 0.0): (None, None),
    }
    columns = ("b", "tw", "tf", "n")
    strata_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, case, strict=True)) for case in expected]
        )
    )
    branches_df = strata_df.withColumn("branch", select_correction_branch(*columns))
    for row in branches_df.withColumn(
        "corrected", compute_corrected_buyers("branch", *columns)
    ).collect():
        assert row[4:] == pytest.approx(expected[row[:4]])
