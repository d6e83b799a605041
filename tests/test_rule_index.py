"""Tests comparing the filter rule index with brute-force rule evaluation, using synthetic attribute values."""

import random
import re
import time
from datetime import date

from basketwave.operators.filters import (
    condition_members,
    rule_condition,
    get_rule_members,
    filter_valid_rules,
)
from basketwave.operators.rule_index import RuleIndex
from tests.tables import rows_of, table

STRING_VALUES = [
    "",
    "a",
    "A",
    "ab",
    "b ",
    "it's",
    '"',
    "\\",
    "${x}",
    "é",
    "\uffee",
    "😀",
    "N/A",
]
NUMERIC_STRINGS = [
    "0",
    "-0",
    "3",
    " 3",
    "2.5",
    "02",
    "-4",
    "1e1",
    "12",
    "03 monthes",
    "3 monthes",
    "12 monthes",
]


def passes(rule, value):
    if value is None:
        return False
    if rule["rule_kind"] in ("in", "not_in"):
        return (value in [entry.strip(" ") for entry in rule["vals"]]) == (
            rule["rule_kind"] == "in"
        )
    if rule["rule_kind"] == "months":
        return value in [
            f"{age:02d} monthes" for age in range(rule["lo"], rule["hi"] + 1)
        ]
    return (
        bool(re.fullmatch(" ?-?[0-9.e]+", value))
        and rule["lo"] <= float(value) <= rule["hi"]
    )


def test_rule_index_and_sql_conditions_match_brute_force(spark):
    rng = random.Random(1)
    rules = [
        {
            "request_id": i - 5,
            "rule_kind": rng.choice(["in", "not_in", "months", "range"]),
            "attrs": rng.choices(["age_2", "age_3"], k=rng.randint(1, 2)),
            "vals": rng.choices(
                STRING_VALUES + NUMERIC_STRINGS[:3], k=rng.randint(1, 9)
            ),
            "lo": rng.randint(-5, 12),
            "hi": rng.randint(-3, 14),
        }
        for i in range(200)
    ]
    values = [*STRING_VALUES, *NUMERIC_STRINGS, "b", "zz", None]
    snapshots = [
        {
            "hhkey": hhkey,
            "dt_record": date(2023, 1, 1),
            "age_2": value,
            "age_3": rng.choice(values),
        }
        for hhkey, value in enumerate(values * 3)
    ]
    expected = [
        (rule["request_id"], snapshot["hhkey"])
        for rule in rules
        for snapshot in snapshots
        if any(passes(rule, snapshot[attribute]) for attribute in rule["attrs"])
    ]
    households_df = table(spark, "households", snapshots)
    requests_df = table(spark, "filter_requests", rules)
    assert (
        rows_of(get_rule_members(households_df, requests_df), "request_id", "hhkey")
        == expected
    )
    sql_conditions = {
        rule.request_id: rule_condition(rule)
        for rule in filter_valid_rules(requests_df, households_df).collect()
    }
    assert (
        rows_of(condition_members(households_df, sql_conditions), "id_flt", "hhkey")
        == expected
    )


def test_overlapping_ranges_use_logarithmic_space_per_range():
    index = RuleIndex.of_ranges([(i, -i, i) for i in range(10_000)])
    assert sum(map(len, index.nodes)) <= 10_000 * 2 * len(index.nodes).bit_length()


def test_runtime_scales_sublinearly_with_unmatched_rules(spark):
    def make_rule(n):
        operands = {
            "vals": ["5000" if n % 3 else "-", f"{n}."],
            "lo": 2 * n + 1,
            "hi": 2 * n + 1,
        }
        return {
            "request_id": n,
            "rule_kind": ["in", "not_in", "range"][n % 3],
            "attrs": ["age_2"],
            **operands,
        }

    def measure_runtime(num_rules):
        requests_df = table(
            spark, "filter_requests", list(map(make_rule, range(num_rules)))
        )
        ids_df = spark.range(500_000, numPartitions=2)
        households_df = ids_df.selectExpr(
            "id AS hhkey", "date(NULL) AS dt_record", "string(5000 + id % 1) AS age_2"
        )
        members_df = get_rule_members(households_df, requests_df)
        start_time = time.perf_counter()
        assert members_df.count() == 0
        return time.perf_counter() - start_time

    # Evaluating each rule individually would take about 100x as long.
    assert 8 * measure_runtime(100) > measure_runtime(10_000)
