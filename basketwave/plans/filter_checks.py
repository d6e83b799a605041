"""Validate requested household filters against the snapshots before they are published."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import errors
from pyspark.sql import DataFrame, SparkSession

from basketwave.operators.conditions import get_rejection_reason
from basketwave.operators.filters import (
    to_member_rows,
    condition_members,
    count_members,
    rules_met,
    filter_valid_rules,
)
from basketwave.sources.folders import materialize

log = logging.getLogger(__name__)

# Runtime errors that a well-formed condition can raise on the data, e.g. by comparing 'N/A' with a number.
_DATA_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
    errors.SparkUpgradeException,
)


@dataclass(frozen=True)
class ValidatedRequests:
    """Requests with their match counts from validation against ``snapshots``.

    ``figures`` lists the count columns, which are null for invalid requests.
    ``members`` holds the matching snapshots of the valid requests, keyed by ``request_id``.
    """

    requests: DataFrame
    figures: list[str]
    members: DataFrame
    snapshots: DataFrame


def validate_rule_requests(
    requests: DataFrame, households: DataFrame, *, keep_members: bool = False
) -> ValidatedRequests:
    """Validate each request's rule and count the ``households`` that match it.

    With ``keep_members``, the matches are materialized in the shared work folder to avoid a second scan.
    """
    snapshots = rules_met(households, requests)
    if keep_members:
        snapshots = materialize(snapshots, "rules-met")
    members = to_member_rows(snapshots)
    counts_df = (
        filter_valid_rules(requests, households)
        .join(count_members(members, "request_id"), "request_id", "left")
        .selectExpr("request_id", "zeroifnull(households) AS households")
    )
    # Collect the counts to the driver: they are reused several times and have only one row per request.
    counts_df = requests.sparkSession.createDataFrame(counts_df.toArrow())
    return ValidatedRequests(
        requests.join(counts_df, "request_id", "left"),
        ["households"],
        members,
        snapshots,
    )


def validate_condition_requests(
    requests: DataFrame, households: DataFrame
) -> ValidatedRequests:
    """Validate each request's SQL ``condition`` and count the matching ``households`` and ``snapshots``.

    A valid condition is a single row-level predicate that evaluates without error on every snapshot; see
    :func:`~basketwave.operators.conditions.get_rejection_reason`.
    """
    conditions = dict(requests.select("request_id", "condition").collect())
    counts = count_valid_matches(households, conditions)
    rows = [
        {"request_id": request_id, "households": n, "snapshots": m}
        for request_id, (n, m) in counts.items()
    ]
    schema = pa.schema(
        dict.fromkeys(("request_id", "households", "snapshots"), pa.int64())
    )
    counts_df = requests.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    )
    members = condition_members(
        households, {request_id: conditions[request_id] for request_id in counts}
    )
    requests_with_counts = requests.join(counts_df, "request_id", "left")
    return ValidatedRequests(
        requests_with_counts,
        schema.names[1:],
        members.withColumnRenamed("id_flt", "request_id"),
        households,
    )


def build_condition_request(
    spark: SparkSession, client: str, label: str, condition: str
) -> DataFrame:
    """Build a single-row request DataFrame for a filter defined by a SQL condition."""
    request = {
        "request_id": [0],
        "client_schema": [client],
        "flt_label": [label],
        "condition": [condition],
    }
    return spark.createDataFrame(pa.table(request))


def check_conditions(
    households: DataFrame, conditions: Mapping[int, str], output_path: str
) -> DataFrame:
    """Count the households that match each SQL condition and write the matching snapshots to ``output_path``.

    Each condition is reported as 'ok', 'empty' or 'invalid' (see :func:`validate_condition_requests`).
    An invalid condition does not affect the others.
    """
    counts = count_valid_matches(households, conditions)
    matched_conditions = {
        condition_id: conditions[condition_id]
        for condition_id, (household_count, _) in counts.items()
        if household_count
    }
    members = condition_members(households, matched_conditions)
    members.selectExpr("int(id_flt) AS condition_no", "hhkey", "dt_year").write.parquet(
        output_path
    )

    def build_result_row(condition_id: int) -> dict[str, object]:
        household_count, snapshot_count = counts.get(condition_id, (None, None))
        status = (
            "invalid"
            if household_count is None
            else "ok" if household_count else "empty"
        )
        return {
            "condition_no": condition_id,
            "status": status,
            "households": household_count,
            "snapshots": snapshot_count,
        }

    fields = {
        "condition_no": pa.int32(),
        "status": pa.string(),
        "households": pa.int64(),
        "snapshots": pa.int64(),
    }
    results = pa.Table.from_pylist(
        [build_result_row(condition_id) for condition_id in conditions],
        pa.schema(fields),
    )
    return households.sparkSession.createDataFrame(results)


def count_valid_matches(
    households: DataFrame, conditions: Mapping[int, str | None]
) -> dict[int, tuple[int, int]]:
    """Count the matching households and snapshots for each valid condition.

    Conditions that fail at runtime are omitted. If none fails, this takes a single scan.
    """

    def count_matches(condition_ids: list[int]) -> dict[int, tuple[int, int]]:
        members = condition_members(
            households,
            {condition_id: conditions[condition_id] for condition_id in condition_ids},
        )
        rows = count_members(members, "id_flt").collect()
        return dict.fromkeys(condition_ids, (0, 0)) | {
            row.id_flt: (row.households, row.snapshots) for row in rows
        }

    return run_with_failure_isolation(
        count_matches, _get_valid_condition_ids(households, conditions)
    )


def materialize_valid_matches(
    households: DataFrame, conditions: Mapping[int, str | None]
) -> tuple[list[int], DataFrame]:
    """Return the ids of the valid conditions and their members, materialized in the shared work folder.

    Conditions that fail at runtime are omitted.
    """

    def materialize_matches(
        condition_ids: list[int],
    ) -> dict[tuple[int, ...], DataFrame]:
        members = condition_members(
            households,
            {condition_id: conditions[condition_id] for condition_id in condition_ids},
        )
        return {tuple(condition_ids): materialize(members, "conditions-met")}

    batches = run_with_failure_isolation(
        materialize_matches, _get_valid_condition_ids(households, conditions)
    )
    empty_df = condition_members(households, {}).limit(0)
    return [
        condition_id for condition_ids in batches for condition_id in condition_ids
    ], reduce(DataFrame.union, batches.values(), empty_df)


def _get_valid_condition_ids(
    households: DataFrame, conditions: Mapping[int, str | None]
) -> list[int]:
    rejection_reasons = {
        condition_id: get_rejection_reason(households, sql)
        for condition_id, sql in conditions.items()
    }
    for condition_id, reason in rejection_reasons.items():
        if reason:
            log.info("condition %d is refused: %s", condition_id, reason)
    return [
        condition_id for condition_id, reason in rejection_reasons.items() if not reason
    ]


def run_with_failure_isolation(
    run_batch: Callable[[list], dict], filters: list
) -> dict:
    """Run all filters as one batch. On a data error, bisect the batch to isolate and skip the failing filters."""
    try:
        return run_batch(filters) if filters else {}
    except (*_DATA_ERRORS, Py4JJavaError) as error:
        # An invalid regex has no dedicated exception class. Any other Py4JJavaError is a cluster failure.
        if isinstance(error, Py4JJavaError) and "PatternSyntaxException" not in str(
            error
        ):
            raise
        if len(filters) == 1:
            log.warning("filter %s fails on the data", filters[0], exc_info=error)
            return {}
    return run_with_failure_isolation(
        run_batch, filters[::2]
    ) | run_with_failure_isolation(run_batch, filters[1::2])
