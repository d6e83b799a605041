"""Household filters that match snapshots against rules or SQL conditions.

A rule references one or more answer columns (``attrs``) and matches if any of them does. Nulls never match.

========  ===========================================================
kind      an answer matches if it
========  ===========================================================
in        equals one of ``vals``
not_in    equals none of ``vals``
months    is an age such as '07 monthes', from ``lo`` to ``hi``
range     parses as a number from ``lo`` to ``hi``
========  ===========================================================

Entries of ``vals`` are trimmed because they are entered manually; answers are compared exactly.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketwave.functions.text import (
    parse_age_in_months_sql,
    parse_number_sql,
    quote_identifier,
    quote_sql_string,
)
from basketwave.operators.conditions import guard_numeric_casts
from basketwave.operators.rule_index import RuleIndex

_NUMERIC_PARSERS = {"months": parse_age_in_months_sql, "range": parse_number_sql}


def _get_answer_columns(households: DataFrame) -> list[str]:
    return [name for name, dtype in households.dtypes if dtype == "string"]


def filter_valid_rules(requests: DataFrame, households: DataFrame) -> DataFrame:
    """Keep requests whose rule has a known kind, references only existing answer columns and has values or bounds."""
    answer_columns_sql = ", ".join(
        map(quote_sql_string, _get_answer_columns(households))
    )
    return requests.selectExpr(
        "request_id",
        "rule_kind",
        "attrs",
        "transform(array_compact(vals), entry -> trim(entry)) AS vals",
        "lo",
        "hi",
    ).filter(
        f"""size(attrs) > 0 AND size(array_except(attrs, array({answer_columns_sql}))) = 0 AND CASE
              WHEN rule_kind IN ('in', 'not_in') THEN size(vals) > 0
              WHEN rule_kind IN ('months', 'range') THEN lo IS NOT NULL AND hi IS NOT NULL
            END"""
    )


def condition_members(
    households: DataFrame, conditions: Mapping[int, str]
) -> DataFrame:
    """Build member lists (``id_flt``, ``hhkey``, ``dt_year``) in one scan from SQL conditions keyed by filter ID.

    Returns a row for every matching snapshot, including duplicates.
    """
    predicates = {
        filter_id: F.expr(guard_numeric_casts(households, sql))
        for filter_id, sql in conditions.items()
    }
    matches = [
        F.when(predicate, F.lit(filter_id))
        for filter_id, predicate in predicates.items()
    ]
    return households.select(
        F.explode(F.array(*matches).cast("array<bigint>")).alias("id_flt"),
        "hhkey",
        F.col("dt_record").alias("dt_year"),
    ).filter("id_flt IS NOT NULL")


def count_members(members: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct ``households`` and total ``snapshots`` in each member list."""
    household_counts = members.groupBy(*keys, "hhkey").count()
    return household_counts.groupBy(*keys).agg(
        F.count("*").alias("households"), F.sum("count").alias("snapshots")
    )


def get_rule_members(households: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row (``request_id``, ``hhkey``, ``dt_year``) per valid request and matching snapshot."""
    return to_member_rows(rules_met(households, requests))


def to_member_rows(snapshots: DataFrame) -> DataFrame:
    """Explode the output of :func:`rules_met` into the schema returned by :func:`get_rule_members`."""
    members = snapshots.selectExpr(
        "explode_outer(met) AS request_id", "hhkey", "dt_record AS dt_year"
    )
    return members.filter("request_id IS NOT NULL")


def rules_met(households: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each snapshot's ``hhkey`` and ``dt_record``, with the IDs of matching valid requests in ``met``.

    Matching rules are looked up for each answer in a :class:`~basketwave.operators.rule_index.RuleIndex`,
    in one scan and without a shuffle. Rules are handwritten and do not grow with the panel, so they are
    embedded in the query plan as literals. Non-matching rules add almost no cost per snapshot.
    """
    rules_by_operand = defaultdict(list)
    for rule in filter_valid_rules(requests, households).collect():
        for operand in _rule_operands_sql(rule):
            rules_by_operand[operand].append(rule)
    operand_exprs = []
    leaf_exprs = []
    match_exprs = ["CAST(array() AS array<bigint>)"]
    for i, (operand, rules) in enumerate(sorted(rules_by_operand.items())):
        index = _index(rules)
        operand_exprs.append(f"{operand} AS value_{i}")
        leaf_exprs.append(f"{index.leaf_of(f'value_{i}')} AS leaf_{i}")
        match_exprs.append(index.rules_above(f"leaf_{i}"))
    return (
        households.selectExpr("hhkey", "dt_record", *operand_exprs)
        .selectExpr("hhkey", "dt_record", *leaf_exprs)
        .selectExpr(
            "hhkey",
            "dt_record",
            f"array_distinct(concat({', '.join(match_exprs)})) AS met",
        )
    )


def rule_condition(rule: Row) -> str:
    """Convert a row from :func:`filter_valid_rules` to a SQL predicate on snapshots."""
    if rule.rule_kind in _NUMERIC_PARSERS:
        comparison = f"BETWEEN {rule.lo} AND {rule.hi}"
    else:
        comparison = f"{'IN' if rule.rule_kind == 'in' else 'NOT IN'} ({', '.join(map(quote_sql_string, rule.vals))})"
    return " OR ".join(
        f"{operand} {comparison}" for operand in _rule_operands_sql(rule)
    )


def _rule_operands_sql(rule: Row) -> list[str]:
    """Return SQL for each operand of the rule: an answer column, either raw or parsed as a number."""
    parser = _NUMERIC_PARSERS.get(rule.rule_kind, str)
    return [parser(quote_identifier(column)) for column in dict.fromkeys(rule.attrs)]


def _index(rules: list[Row]) -> RuleIndex:
    """Build an index of rules that share the same operand."""
    if rules[0].rule_kind in _NUMERIC_PARSERS:
        return RuleIndex.of_ranges(
            [(rule.request_id, rule.lo, rule.hi) for rule in rules]
        )
    return RuleIndex.of_lists(
        [(rule.request_id, rule.vals, rule.rule_kind == "not_in") for rule in rules]
    )
