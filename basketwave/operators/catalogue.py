"""The filter catalogue: one ID per client and filter name.

Names are normalised labels, so labels that differ only in case or punctuation share an ID.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.text import normalize_filter_name

NAME = ["client_schema", "flt_name"]
CATALOGUE_SCHEMA = "id_flth bigint, flt_label string, client_schema string, flt_name string, flt_path string"
ROOT_PATH = "/"


def build_catalogue_entries(requests: DataFrame, id_column: str) -> DataFrame:
    """Build catalogue rows from the requests that have an ID, keeping the earliest label for each entry."""
    return (
        requests.filter(F.col(id_column).isNotNull())
        .groupBy(
            F.col(id_column).alias("id_flth"),
            "client_schema",
            normalize_filter_name("flt_label").alias("flt_name"),
        )
        .agg(F.min_by("flt_label", "request_id").alias("flt_label"))
        .withColumn("flt_path", F.lit(ROOT_PATH))
    )


def resolve_ids(
    requests: DataFrame, catalogue: DataFrame, clients: Iterable[str]
) -> DataFrame:
    """Add ``flt_name``, ``status`` and ``id_flt`` to each request.

    The status is 'bad_client', 'ambiguous' (the catalogue has several IDs for the name), 'created'
    (the first request for a new name) or 'found'. New names get sequential IDs after the catalogue's
    maximum ID, in request order. A request that already has a status keeps it and gets no ID.
    """
    if "status" not in requests.columns:
        requests = requests.withColumn("status", F.lit(None).cast("string"))
    existing_ids = catalogue.groupBy(*NAME).agg(
        F.min("id_flth").alias("known_id"), F.max("id_flth").alias("other_id")
    )
    rejection_status = F.when(
        ~F.col("client_schema").isin(list(clients)), "bad_client"
    ).when(F.col("known_id") != F.col("other_id"), "ambiguous")
    validated = (
        requests.withColumn("flt_name", normalize_filter_name("flt_label"))
        .join(existing_ids, NAME, "left")
        .withColumn("status", F.coalesce("status", rejection_status))
    )
    max_id = F.coalesce(catalogue.agg(F.max("id_flth")).scalar(), F.lit(0))
    # Gapless IDs require an unpartitioned window, but it only covers the names that are new in this run.
    new_names = (
        validated.filter("status IS NULL AND known_id IS NULL")
        .groupBy(*NAME)
        .agg(F.min("request_id").alias("first_request"))
        .withColumn(
            "new_id", max_id + F.row_number().over(Window.orderBy("first_request"))
        )
    )
    resolved = validated.join(new_names, NAME, "left").withColumns(
        {
            "id_flt": F.expr("if(status IS NULL, coalesce(known_id, new_id), NULL)"),
            "status": F.expr(
                "coalesce(status, if(request_id = first_request, 'created', 'found'))"
            ),
        }
    )
    return resolved.select(*requests.columns, "flt_name", "id_flt")
