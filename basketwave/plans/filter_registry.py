"""Shared logic for both household filter backends: ids, definitions and request statuses."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from basketwave.functions.text import normalize_filter_name
from basketwave.operators.catalogue import (
    CATALOGUE_SCHEMA,
    NAME,
    build_catalogue_entries,
    resolve_ids,
)
from basketwave.operators.households import attach_publish_metadata
from basketwave.plans.filter_checks import ValidatedRequests
from basketwave.sources.folders import materialize
from basketwave.sources.stored_table import StoredTable

_DEFINITION_SCHEMA = """list_key bigint, client_schema string, flt_name string, id_flt bigint, as_of date,
    rule_kind string, attrs array<string>, vals array<string>, lo int, hi int, condition string"""

# Members are keyed by a 60-bit hash of the filter's client and name. Names can be long and would
# otherwise be shuffled with every member row.
_LIST_KEY_SQL = (
    "bigint(conv(left(sha2(concat(client_schema, '.', flt_name), 256), 15), 16, 10))"
)


class FilterRegistry(ABC):
    """Base class for registries that store the filter catalogue and one definition per client and filter name.

    Requests with status 'invalid_rule', 'empty', 'bad_client' or 'ambiguous' are not persisted.
    Among the remaining requests for a client and name, the latest is 'published' and overwrites any filter
    with that name; earlier ones are 'replaced'. Each published filter is read back and recounted, and gets
    status 'mismatch' if its ``households`` count differs from the count found during validation.
    """

    def __init__(self, spark: SparkSession, path: str, clients: Iterable[str]) -> None:
        self._spark = spark
        self._clients = tuple(clients)
        self.catalogue = StoredTable(
            spark, f"{path}/catalogue", CATALOGUE_SCHEMA, "'all'"
        )
        self.definitions = StoredTable(
            spark, f"{path}/definitions", _DEFINITION_SCHEMA, "'all'"
        )

    def members(self, client: str, label: str) -> DataFrame:
        """Return a published filter's members in the format that KPI runs expect."""
        (name,) = (
            self._spark.range(1).select(normalize_filter_name(F.lit(label))).first()
        )
        try:
            return self.members_of([(client, name)])
        except KeyError:
            raise KeyError(
                f"client {client!r} has no published filter {label!r}"
            ) from None

    def members_of(
        self, names: Iterable[tuple[str, str]], id_column: str = "id_flt"
    ) -> DataFrame:
        """Return the members for the given (client, catalogue name) pairs, for use in a single KPI run.

        An imported catalogue may map several names to one id; set ``id_column`` to 'list_key' to keep them distinct.
        """
        definitions_by_name = {
            (row.client_schema, row.flt_name): row
            for row in self.definitions.read().collect()
        }
        requested_names = sorted(set(map(tuple, names)))
        if missing_names := [
            name for name in requested_names if name not in definitions_by_name
        ]:
            raise KeyError(f"these filters are not published: {missing_names}")
        members, as_of = self._read(
            [definitions_by_name[name] for name in requested_names]
        )
        members = members.select(F.col(id_column).alias("id_flt"), "hhkey", "dt_year")
        hash_input = [
            {
                key: value
                for key, value in definitions_by_name[name].asDict().items()
                if key != "as_of"
            }
            for name in requested_names
        ]
        return attach_publish_metadata(
            members, hashlib.sha256(repr(hash_input).encode()).hexdigest(), as_of
        )

    def names(self) -> DataFrame:
        """Return the client, name, id and ``list_key`` of every published filter."""
        return self.definitions.read().select(*NAME, "id_flt", "list_key")

    def adopt(self, requests: DataFrame) -> None:
        """Import the ids supplied with the requests (``id_flth``) into the catalogue."""
        supplied_entries = build_catalogue_entries(requests, "id_flth")
        self.catalogue.append(
            supplied_entries.join(
                self.catalogue.read(), ["id_flth", *NAME], "left_anti"
            )
        )

    def register(self, requests: DataFrame) -> DataFrame:
        """Get or create an id for each request; see :func:`~basketwave.operators.catalogue.resolve_ids`.

        Ids supplied with the requests (``id_flth``) are also added to the catalogue. Existing ids never
        change, so registration is idempotent.
        """
        stored_entries = known_entries = self.catalogue.read()
        if "id_flth" in requests.columns:
            known_entries = stored_entries.unionByName(
                build_catalogue_entries(requests, "id_flth")
            )
        resolved = materialize(
            resolve_ids(requests, known_entries, self._clients), "filter-ids"
        )
        entries = known_entries.unionByName(
            build_catalogue_entries(resolved.filter("status = 'created'"), "id_flt")
        )
        self.catalogue.append(
            entries.join(stored_entries, ["id_flth", *NAME], "left_anti")
        )
        return resolved

    @abstractmethod
    def _read(self, definitions: list[Row]) -> tuple[DataFrame, date]:
        """Return the filters' members (list_key, id_flt, hhkey, dt_year) and the last snapshot date they all cover."""

    @abstractmethod
    def _provide(self, published: DataFrame, members: DataFrame) -> DataFrame:
        """Make the published filters readable, then read them back to count ``households`` per ``list_key``."""

    def _publish(self, validated: ValidatedRequests) -> DataFrame:
        failure_sql = "CASE WHEN households IS NULL THEN 'invalid_rule' WHEN households = 0 THEN 'empty' END"
        registered = self.register(
            validated.requests.withColumn("status", F.expr(failure_sql))
        )

        latest_request_id = F.expr("max(if(id_flt IS NULL, NULL, request_id))").over(
            Window.partitionBy(*NAME)
        )
        status_sql = "CASE WHEN id_flt IS NULL THEN status WHEN request_id = latest THEN 'published' ELSE 'replaced' END"
        results = registered.withColumn("latest", latest_request_id).withColumns(
            {"status": F.expr(status_sql), "list_key": F.expr(_LIST_KEY_SQL)}
        )

        # Add missing columns as nulls: rule requests lack the condition, and condition requests lack the rule columns.
        published = results.filter("status = 'published'").unionByName(
            self.definitions.read([]), True
        )
        published_counts = self._provide(published, validated.members)
        unchanged_definitions = self.definitions.read().join(
            published, "list_key", "left_anti"
        )
        new_definitions = published.withColumn(
            "as_of", get_latest_snapshot_date(validated.snapshots)
        )
        self.definitions.replace(
            unchanged_definitions.union(
                new_definitions.select(*unchanged_definitions.columns)
            )
        )

        return results.join(
            published_counts.selectExpr("list_key", "households AS stored"),
            "list_key",
            "left",
        ).selectExpr(
            "request_id",
            *NAME,
            "if(status = 'published' AND stored IS DISTINCT FROM households, 'mismatch', status) AS status",
            "id_flt",
            *validated.figures,
        )


def get_latest_snapshot_date(households: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery."""
    return households.agg(F.max("dt_record")).scalar()
