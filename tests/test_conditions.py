"""Tests for validating SQL filter conditions. All conditions are synthetic, and many are deliberately adversarial."""

from datetime import date

import pytest

from basketwave import FilterStore
from basketwave.operators import conditions
from basketwave.operators.conditions import parenthesize, get_rejection_reason
from basketwave.plans.filter_checks import count_valid_matches
from tests.tables import rows_of, table

TIME_DEPENDENT_CONDITIONS = [
    "dt_record < 'today'",
    "dt_record BETWEEN '2020-01-01' AND 'now'",
    "dt_record < cast(concat('to', 'day') AS date)",
    "dt_record IN (DATE '2020-01-01', ' Yesterday ')",
    "dt_record < to_date(reverse('worromot'))",
    "dt_record < try_cast(nvl(NULL, 'today') AS date)",
    "dt_record < 'now'::timestamp_ntz",
    "datediff('today', dt_record) < 365",
    "year('now') = year(dt_record)",
    "coalesce(dt_record, 'today') > '2020-01-01'",
    "exists(array(1), n -> dt_record < date('today') + n)",
    "dt_record < DATE /* a day */ 'today'",
    r"maternity = '😀' OR dt_record < date'to\u0064ay'",
    "dt_record < TIMESTAMP 'now'",
    "dt_record < TIMESTAMP '12:00:00'",
    "dt_record < timestamp('T12:00')",
    "dt_record < timestamp(if(hhkey > 1, '12:00', '13:00'))",
    "dt_record < curdate()",
    "dt_record < localtimestamp()",
]
TIME_INDEPENDENT_CONDITIONS = [
    "maternity = 'N/A' -- up to date 'today'",
    "maternity = 'today' /* cast('now' AS date) */",
    "maternity <> \"date 'today'\"",
    "dt_record > 'epoch'",
    "dt_record < cast(concat('2024', '-01-01') AS date)",
    "dt_record BETWEEN DATE '2020-01-01' AND TIMESTAMP '2024-01-01 12:00:00'",
    "try_cast(nullif(maternity, 'today') AS date) IS NULL",
    "maternity LIKE '%now%' -- ${env:HOME} \\",
]
OTHER_CONDITION_CASES = {
    "rand() < 1": conditions.REASON_RANDOM,
    "length(hex(aes_encrypt(maternity, '0123456789abcdef'))) > 1": conditions.REASON_RANDOM,
    "maternity = '${env:HOME}'": conditions.REASON_SESSION_DEPENDENT,
    "maternity = current_database()": conditions.REASON_SESSION_DEPENDENT,
    "dt_record < date(reflect('java.lang.String', 'valueOf', 2020))": conditions.REASON_EXTERNAL_CODE,
    "hhkey IN (SELECT 1)": conditions.REASON_CROSS_ROW,
    "dt_record < date(string(1 / 0))": conditions.REASON_MALFORMED,
    "maternity": conditions.REASON_MALFORMED,
}


@pytest.fixture
def households(spark):
    return table(
        spark,
        "households",
        [{"hhkey": 1, "dt_record": date(2023, 1, 1), "maternity": "N/A"}],
    )


def test_rejection_reasons_are_correct_with_or_without_comments(households):
    expected = (
        dict.fromkeys(TIME_DEPENDENT_CONDITIONS, conditions.REASON_TIME_DEPENDENT)
        | dict.fromkeys(TIME_INDEPENDENT_CONDITIONS)
        | OTHER_CONDITION_CASES
    )
    assert {sql: get_rejection_reason(households, sql) for sql in expected} == expected
    comment_template = (
        "/* date 'today', rand() */ {} \n-- ; SELECT now(), it's 'now'::date"
    )
    assert {
        sql: get_rejection_reason(households, comment_template.format(sql))
        for sql in expected
    } == expected


def test_parenthesized_condition_can_be_followed_by_more_sql(households):
    for condition in TIME_INDEPENDENT_CONDITIONS:
        assert households.filter(f"{parenthesize(condition)} AND false").isEmpty()


def test_time_dependent_conditions_are_not_published(spark, households, tmp_path):
    predicates = [*TIME_DEPENDENT_CONDITIONS[:3], TIME_INDEPENDENT_CONDITIONS[0]]
    rows = [
        {
            "request_id": n,
            "client_schema": "shop",
            "flt_label": f"f{n}",
            "condition": predicates[n],
        }
        for n in range(4)
    ]
    store = FilterStore(spark, str(tmp_path), ["shop"])
    result_df = store.publish_conditions(
        table(spark, "filter_conditions", rows), households
    )
    assert rows_of(result_df, "request_id", "status") == [
        *((n, "invalid_rule") for n in range(3)),
        (3, "published"),
    ]
    assert rows_of(store.names(), "flt_name") == [("flth_f3",)]


def test_invalid_date_conditions_do_not_block_valid_conditions(households):
    predicates = [
        "to_date(maternity, 'YYYY-ww') < dt_record",
        "to_date('2020-01-01 and later', 'yyyy-MM-dd') < dt_record",
        "'today' BETWEEN dt_record AND dt_record + 1",
        "dt_record < date(if(hhkey > 0, 'today', 'now'))",
        "hhkey = 1",
    ]
    assert count_valid_matches(
        households.checkpoint(), dict(enumerate(predicates))
    ) == {4: (1, 1)}
