"""Household filters as materialized member lists, which are cheap to read and do not change until refreshed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketwave.operators.catalogue import NAME
from basketwave.operators.filters import (
    to_member_rows,
    count_members,
    rules_met,
    filter_valid_rules,
)
from basketwave.plans.filter_checks import (
    validate_condition_requests,
    validate_rule_requests,
    build_condition_request,
    materialize_valid_matches,
)
from basketwave.plans.filter_registry import FilterRegistry, get_latest_snapshot_date
from basketwave.sources.folders import materialize, generate_unique_name
from basketwave.sources.stored_table import StoredTable

_MEMBER_LIST_SCHEMA = "list_key bigint, id_flt bigint, hhkey bigint, dt_year date"


class FilterStore(FilterRegistry):
    """A :class:`~basketwave.plans.filter_registry.FilterRegistry` that stores a member list for each definition."""

    def __init__(self, spark: SparkSession, path: str, clients: Iterable[str]) -> None:
        super().__init__(spark, path, clients)
        self.lists = StoredTable(
            spark, f"{path}/lists", _MEMBER_LIST_SCHEMA, "list_key"
        )

    def all_members(self) -> DataFrame:
        """Return the members of every stored list, with the client and filter name on each row."""
        return (
            self.names()
            .join(self.lists.read().drop("id_flt"), "list_key")
            .drop("list_key")
        )

    def publish(self, requests: DataFrame, households: DataFrame) -> DataFrame:
        """Publish requests as stored member lists and return the status of each request."""
        return self._publish(
            validate_rule_requests(requests, households, keep_members=True)
        )

    def publish_conditions(
        self, requests: DataFrame, households: DataFrame
    ) -> DataFrame:
        """Like :meth:`publish`, for filters defined by a SQL ``condition``. Also counts the matching ``snapshots``."""
        return self._publish(validate_condition_requests(requests, households))

    def publish_condition(
        self, client: str, label: str, condition: str, households: DataFrame
    ) -> DataFrame:
        """Publish a single filter with :meth:`publish_conditions`."""
        request = build_condition_request(self._spark, client, label, condition)
        return self.publish_conditions(request, households).drop(
            "request_id", "snapshots"
        )

    def refresh(self, households: DataFrame) -> DataFrame:
        """Recompute every list from its stored definition, picking up inserted, updated and deleted snapshots.

        Each filter is reported as 'refreshed', 'unchanged' (its list is not rewritten) or 'failed' (its
        definition can no longer be evaluated). A failed filter keeps its previous list and does not affect the others.
        """
        definitions = self.definitions.read()
        requests = definitions.withColumnRenamed("list_key", "request_id")
        conditions = dict(
            requests.filter("condition IS NOT NULL")
            .select("request_id", "condition")
            .collect()
        )
        # Evaluating the filters is expensive, so materialize the matches for both the comparison and the write.
        valid_condition_keys, matches = materialize_valid_matches(
            households, conditions
        )
        valid_keys = [
            *valid_condition_keys,
            *(
                rule.request_id
                for rule in filter_valid_rules(requests, households).collect()
            ),
        ]
        members = to_member_rows(
            materialize(rules_met(households, requests), "rules-met")
        ).union(matches)
        members = members.withColumnRenamed("request_id", "list_key")

        new_checksums = _compute_checksums(members)
        stored_checksums = _compute_checksums(self.lists.read(valid_keys))
        changed_keys = [
            key
            for key in valid_keys
            if new_checksums.get(key) != stored_checksums.get(key)
        ]
        is_valid = F.col("list_key").isin(valid_keys)
        is_changed = F.col("list_key").isin(changed_keys)
        if changed_keys:
            ids = definitions.filter(is_changed).select("list_key", "id_flt")
            self.lists.replace(members.join(ids, "list_key"), changed_keys)
        as_of = F.when(is_valid, get_latest_snapshot_date(households)).otherwise(
            F.col("as_of")
        )
        self.definitions.replace(definitions.withColumn("as_of", as_of))
        status = (
            F.when(is_changed, "refreshed")
            .when(is_valid, "unchanged")
            .otherwise("failed")
        )
        return definitions.select(*NAME, "id_flt", status.alias("status"))

    def _read(self, definitions: list[Row]) -> tuple[DataFrame, date]:
        as_of = min(
            (definition.as_of or date.min for definition in definitions),
            default=date.max,
        )
        return self.lists.read(definition.list_key for definition in definitions), as_of

    def _provide(self, published: DataFrame, members: DataFrame) -> DataFrame:
        publication_id = generate_unique_name("publication")
        keys = published.select("request_id", "list_key", "id_flt")
        self.lists.replace(members.join(keys, "request_id"), delivery=publication_id)
        return count_members(self.lists.rows_of(publication_id), "list_key")


def _compute_checksums(members: DataFrame) -> dict[int, object]:
    """Compute an order-independent checksum for each list by summing its row hashes."""
    return dict(
        members.groupBy("list_key")
        .agg(F.sum(F.xxhash64("hhkey", "dt_year").cast("decimal(28)")))
        .collect()
    )
