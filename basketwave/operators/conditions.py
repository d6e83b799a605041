"""Validation of SQL conditions used as household filters.

Spark parses and resolves the SQL, and validation runs on the resulting expression tree, so comments,
escapes and call syntax do not affect the result. No data is read. The only expressions evaluated are
constants that are cast to a date, and only after the condition is known not to call external code.
"""

import re
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from basketwave.functions.text import quote_sql_string
from basketwave.sources.folders import create_empty_df

REASON_TIME_DEPENDENT = "it reads the clock"
REASON_RANDOM = "it calls on chance"
REASON_SESSION_DEPENDENT = "it reads the session or its environment"
REASON_EXTERNAL_CODE = "it calls outside code"
REASON_CROSS_ROW = "it looks at other rows"
REASON_MALFORMED = "it is not one true-or-false test of the household columns"

# Catalyst expression classes that depend on more than a single snapshot row, keyed by rejection reason.
_FORBIDDEN_NODE_PATTERNS = {
    REASON_CROSS_ROW: re.compile("Subquery|^Exists$|ListQuery|Window"),
    REASON_EXTERNAL_CODE: re.compile("Reflect|UDF|SQL(Scalar)?Function|ApplyFunction"),
    REASON_TIME_DEPENDENT: re.compile(
        "^(Current(Date|Time|Timestamp)|Now|LocalTimestamp)$"
    ),
    REASON_SESSION_DEPENDENT: re.compile("^Current|VariableReference"),
    REASON_RANDOM: re.compile("AesEncrypt"),
    REASON_MALFORMED: re.compile("Alias$"),
}

# Strings that Spark resolves against the current time when casting: relative dates and times without a date.
_RELATIVE_DATE_PATTERN = re.compile(
    r"[\x00-\x20]*(now|today|tomorrow|yesterday)\b", re.IGNORECASE
)
_TIME_ONLY_PATTERN = re.compile(r"[\x00-\x20]*(T[0-9]|[0-9]{1,2}:)")
_DATETIME_TYPE_PATTERN = re.compile(r"(date|timestamp(_[ln]tz)?)\b", re.IGNORECASE)

_NUMERIC_TYPE_PATTERN = re.compile(r"((tiny|small|big)?int|float|double|decimal)\b")
# Any string that Spark can parse as a number contains a digit or represents infinity or NaN.
_MAYBE_NUMERIC_PATTERN = r"(?i)\p{Nd}|inf|nan"


def is_valid_condition(households: DataFrame, condition: str | None) -> bool:
    """Return whether the condition is a single boolean expression that depends only on one snapshot's columns."""
    return get_rejection_reason(households, condition) is None


def get_rejection_reason(households: DataFrame, condition: str | None) -> str | None:
    """Return the reason the condition is not a valid filter on the household snapshots, or ``None`` if it is valid."""
    if condition is None:
        return REASON_MALFORMED
    try:
        return next(_iter_rejection_reasons(households, condition), None)
    except (PySparkException, Py4JJavaError):
        return REASON_MALFORMED


def parenthesize(condition: str) -> str:
    """Wrap a valid condition in parentheses, adding a newline so a trailing comment cannot hide the closing one."""
    return f"({condition} \n)"


def guard_numeric_casts(households: DataFrame, condition: str) -> str:
    """Rewrite a valid condition to skip numeric ``TRY_CAST`` on clearly non-numeric strings, preserving its result.

    ``TRY_CAST`` throws and catches an exception for every value such as 'N/A', which costs far more than the
    rest of the scan. A plain ``CAST`` is left unchanged because it is expected to fail on such values.
    """
    if "try_cast" not in condition.lower():
        return condition
    string_columns = {
        name.lower() for name, dtype in households.dtypes if dtype == "string"
    }
    columns_by_span = {}
    for name, node in _walk_expression(
        _parse_expression(households.sparkSession, condition)
    ):
        if name == "Cast" and _NUMERIC_TYPE_PATTERN.match(
            node.dataType().simpleString()
        ):
            child, origin = node.child(), node.origin()
            if (
                child.nodeName() == "UnresolvedAttribute"
                and child.name().lower() in string_columns
            ):
                columns_by_span[
                    origin.startIndex().get(), origin.stopIndex().get() + 1
                ] = child.sql()
    for (start, stop), column_sql in sorted(columns_by_span.items(), reverse=True):
        if (cast_sql := condition[start:stop]).lower().startswith("try_cast"):
            condition = f"{condition[:start]}if({column_sql} RLIKE {quote_sql_string(_MAYBE_NUMERIC_PATTERN)}, {cast_sql}, NULL){condition[stop:]}"
    return condition


def _iter_rejection_reasons(households: DataFrame, condition: str) -> Iterator[str]:
    """Yield rejection reasons lazily. Each check is safe only if earlier ones passed: resolving a subquery would open its tables."""
    spark = households.sparkSession
    session_expr = (
        spark._jsparkSession.sessionState().sqlParser().parseExpression(condition)
    )
    yield from _check_forbidden_nodes(session_expr)
    raw_expr = _parse_expression(spark, condition)
    yield from (
        REASON_TIME_DEPENDENT
        for dtype, value in _iter_typed_literals(spark, raw_expr, condition)
        if _is_time_dependent_literal(value, dtype)
    )
    # The session parser substitutes variables such as ${env:HOME}, even inside string literals.
    if "${" in condition and not session_expr.equals(raw_expr):
        yield REASON_SESSION_DEPENDENT

    plan = (
        create_empty_df(spark, households.schema)
        .filter(condition)
        ._jdf.queryExecution()
        .analyzed()
    )
    if plan.nodeName() != "Filter":
        yield REASON_MALFORMED
    yield from _check_forbidden_nodes(plan.condition())
    if not plan.condition().deterministic():
        yield REASON_RANDOM
    expanded_expr = (
        _get_catalyst_class(spark, "optimizer.ReplaceExpressions")
        .apply(plan)
        .condition()
    )
    yield from (
        REASON_TIME_DEPENDENT
        for name, node in _walk_expression(expanded_expr)
        if name == "Cast" and _is_time_dependent_cast(node)
    )


def _check_forbidden_nodes(expression: JavaObject) -> Iterator[str]:
    class_names = {name for name, _ in _walk_expression(expression)}
    return (
        reason
        for reason, pattern in _FORBIDDEN_NODE_PATTERNS.items()
        if any(map(pattern.search, class_names))
    )


def _iter_typed_literals(
    spark: SparkSession, expression: JavaObject, sql: str
) -> Iterator[tuple[str, str]]:
    """Yield the type and source text of literals such as DATE 'today'; the parser keeps only their value and offsets."""
    for name, node in _walk_expression(expression):
        if name == "Literal" and _DATETIME_TYPE_PATTERN.match(
            dtype := node.dataType().simpleString()
        ):
            start = node.origin().startIndex().get()
            stop = node.origin().stopIndex().get()
            yield dtype, _parse_expression(
                spark, sql[_DATETIME_TYPE_PATTERN.match(sql, start).end() : stop + 1]
            ).toString()


def _is_time_dependent_cast(cast: JavaObject) -> bool:
    """Return whether a cast, explicit or added by Spark to compare a date with a string, depends on the current date."""
    dtype = cast.dataType().simpleString()
    if not _DATETIME_TYPE_PATTERN.search(dtype):
        return False
    child = cast.child()
    if _is_constant_string(child):
        return _is_time_dependent_literal(str(child.eval(None)), dtype)
    # Spark resolves relative dates only in constants, but also fills in the date of time-only strings per row.
    constants = (
        node
        for _, node in _walk_expression(child, _is_constant_string)
        if _is_constant_string(node)
    )
    return "timestamp" in dtype and any(
        _TIME_ONLY_PATTERN.match(str(constant.eval(None))) for constant in constants
    )


def _is_time_dependent_literal(value: str, dtype: str) -> bool:
    return bool(
        _RELATIVE_DATE_PATTERN.match(value)
        or (dtype == "timestamp" and _TIME_ONLY_PATTERN.match(value))
    )


def _is_constant_string(node: JavaObject) -> bool:
    return node.foldable() and node.dataType().typeName().startswith("string")


def _walk_expression(
    root: JavaObject, should_prune: Callable[[JavaObject], bool] = lambda _: False
) -> Iterator[tuple[str, JavaObject]]:
    """Yield ``(class name, node)`` pairs depth-first, skipping the descendants of nodes that match ``should_prune``."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node.getClass().getSimpleName(), node
        if not should_prune(node):
            children = node.children()
            stack.extend(children.apply(i) for i in range(children.size()))


def _parse_expression(spark: SparkSession, sql: str) -> JavaObject:
    return _get_catalyst_class(spark, "parser.CatalystSqlParser")().parseExpression(sql)


def _get_catalyst_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.spark.sql.catalyst.{name}")
