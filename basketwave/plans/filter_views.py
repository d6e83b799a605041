"""Household filters as live views in the Spark catalog: ``SELECT * FROM acct_food.flth_town_city``.

A view stores no members. It applies its rule or condition to the households table on every read, so
inserted, updated and deleted snapshots are reflected immediately. Query predicates, e.g. on ``dt_year``,
are pushed down to the scan, and columns that the filter does not need are pruned.
"""

import logging
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketwave.functions.text import quote_identifier, quote_sql_string
from basketwave.operators.conditions import (
    parenthesize,
    get_rejection_reason,
    guard_numeric_casts,
)
from basketwave.operators.filters import rule_condition, filter_valid_rules
from basketwave.plans.filter_checks import (
    validate_condition_requests,
    validate_rule_requests,
    build_condition_request,
    run_with_failure_isolation,
)
from basketwave.plans.filter_registry import FilterRegistry
from basketwave.sources.folders import Location
from basketwave.sources.schemas import require_columns

log = logging.getLogger(__name__)

# Each view adds a separate scan, and query planning slows down as the number of scans grows.
_VIEWS_PER_JOB = 32

_STATS_FIELDS = {
    "snapshots": pa.int64(),
    "households": pa.int64(),
    "last_date": pa.date32(),
}
_FILTER_FIELDS = {
    "list_key": pa.int64(),
    "client_schema": pa.string(),
    "flt_name": pa.string(),
    "id_flt": pa.int64(),
}


class FilterViews(FilterRegistry):
    """A :class:`~basketwave.plans.filter_registry.FilterRegistry` that publishes filters as ``<client>.<name>`` views.

    ``households`` is the name of the catalog table that holds the snapshots. Each view returns ``id_flt``,
    ``hhkey`` and ``dt_year`` for every matching snapshot, including duplicates. A client's schema is
    created if it does not exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, clients: Iterable[str], households: str
    ) -> None:
        super().__init__(spark, path, clients)
        self._schemas = Location.at(spark, path) / "schemas"
        self._households = households

    def publish(self, requests: DataFrame) -> DataFrame:
        """Publish requests as views and return the status of each request."""
        return self._publish(validate_rule_requests(requests, self._snapshots()))

    def publish_conditions(self, requests: DataFrame) -> DataFrame:
        """Like :meth:`publish`, for filters defined by a SQL ``condition``. Also counts the matching ``snapshots``."""
        return self._publish(validate_condition_requests(requests, self._snapshots()))

    def publish_condition(self, client: str, label: str, condition: str) -> DataFrame:
        """Publish a single filter with :meth:`publish_conditions`."""
        request = build_condition_request(self._spark, client, label, condition)
        return self.publish_conditions(request).drop("request_id", "snapshots")

    def restore(self) -> list[str]:
        """Recreate all views from their definitions, e.g. in a new catalog, and return their names.

        Definitions are revalidated. Any that are no longer compatible with the table are skipped with a warning.
        """
        return [
            _get_view_name(definition)
            for definition in self._create(self.definitions.read())
        ]

    def sizes(self) -> DataFrame:
        """Return each view's ``snapshots``, distinct ``households`` and ``last_date``, by client, name and id.

        All three are null for a view that cannot be read, e.g. because its condition fails on a new snapshot.
        """
        return self._measured(self.definitions.read().collect()).drop("list_key")

    def _snapshots(self) -> DataFrame:
        snapshots = self._spark.table(self._households)
        require_columns(snapshots, ["hhkey", "dt_record"], f"table {self._households}")
        return snapshots

    def _read(self, definitions: list[Row]) -> tuple[DataFrame, date]:
        queries = [
            f"SELECT {row.list_key}L AS list_key, * FROM {_get_view_name(row)}"
            for row in definitions
        ]
        empty_query = "SELECT 0L AS list_key, 0L AS id_flt, 0L AS hhkey, date(NULL) AS dt_year WHERE false"
        return self._spark.sql(" UNION ALL ".join(queries) or empty_query), date.max

    def _provide(self, published: DataFrame, members: DataFrame) -> DataFrame:
        return self._measured(self._create(published))

    def _create(self, definitions: DataFrame) -> list[Row]:
        """Create or replace a view for each valid definition and return those definitions."""
        snapshots, created = self._snapshots(), []
        rules = filter_valid_rules(
            definitions.withColumn("request_id", F.col("list_key")), snapshots
        )
        predicates = {rule.request_id: rule_condition(rule) for rule in rules.collect()}
        for definition in definitions.collect():
            predicate = predicates.get(definition.list_key)
            if predicate is None and (
                reason := get_rejection_reason(snapshots, definition.condition)
            ):
                log.warning("%s gets no view: %s", _get_view_name(definition), reason)
                continue
            predicate = predicate or parenthesize(
                guard_numeric_casts(snapshots, definition.condition)
            )
            if definition.client_schema not in {row.client_schema for row in created}:
                location = quote_sql_string(
                    (self._schemas / definition.client_schema).path
                )
                self._spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(definition.client_schema)} LOCATION {location}"
                )
            self._spark.sql(f"""CREATE OR REPLACE VIEW {_get_view_name(definition)} AS
                    SELECT {definition.id_flt}L AS id_flt, bigint(hhkey) AS hhkey, date(dt_record) AS dt_year
                    FROM {self._households} WHERE {predicate}""")
            created.append(definition)
        return created

    def _measured(self, definitions: list[Row]) -> DataFrame:
        # Only conditions can fail at runtime, so sort rules last to keep them out of batches that may be retried.
        definitions_by_name = {
            _get_view_name(row): row
            for row in sorted(definitions, key=lambda row: row.condition is None)
        }

        def compute_stats(view_names: list[str]) -> dict[int, tuple]:
            views = [definitions_by_name[name] for name in view_names]
            household_stats = (
                self._read(views)[0]
                .groupBy("list_key", "hhkey")
                .agg(F.count("*"), F.max("dt_year"))
            )
            grouped = household_stats.toDF("list_key", "hhkey", "rows", "last").groupBy(
                "list_key"
            )
            stats_rows = grouped.agg(
                F.sum("rows"), F.count("*"), F.max("last")
            ).collect()
            return {view.list_key: (0, 0, None) for view in views} | {
                row[0]: row[1:] for row in stats_rows
            }

        view_names, stats = list(filter(self._resolves, definitions_by_name)), {}
        for start in range(0, len(view_names), _VIEWS_PER_JOB):
            stats |= run_with_failure_isolation(
                compute_stats, view_names[start : start + _VIEWS_PER_JOB]
            )
        rows = [
            {name: definition[name] for name in _FILTER_FIELDS}
            | dict(zip(_STATS_FIELDS, stats.get(definition.list_key, ())))
            for definition in definitions
        ]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema(_FILTER_FIELDS | _STATS_FIELDS))
        )

    def _resolves(self, view_name: str) -> bool:
        try:
            return bool(self._spark.table(view_name).columns)
        except AnalysisException as error:
            log.warning("%s cannot be read", view_name, exc_info=error)
            return False


def _get_view_name(definition: Row) -> str:
    return f"{quote_identifier(definition.client_schema)}.{quote_identifier(definition.flt_name)}"
