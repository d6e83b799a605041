from pyspark.sql import functions as F

from basketwave.operators.joins import (
    deduplicate_with_counts,
    join_by_lookup,
    join_counted,
    explode_copies,
)
from tests.compare import assert_same_rows, get_physical_plan


def test_counted_join_matches_regular_join(spark):
    left = spark.sql(
        "VALUES (1, 'a'), (1, 'a'), (1, NULL), (2, 'b'), (2, 'b'), (NULL, 'c') AS t(key, x)"
    )
    right = spark.sql(
        "VALUES (1, 'p'), (1, 'p'), (1, 'p'), (1, 'q'), (NULL, 'r'), (3, 's') AS t(key, y)"
    )
    for how in ("inner", "left"):
        joined_df = join_counted(
            deduplicate_with_counts(left, "key", "x"),
            deduplicate_with_counts(right, "key", "y"),
            ["key"],
            how,
        )
        assert_same_rows(explode_copies(joined_df, "key"), left.join(right, "key", how))


def test_explode_copies_distributes_rows_across_partitions(spark):
    exploded_df = explode_copies(spark.sql("SELECT 1 AS key, 100001D AS copies"), "key")
    partition_sizes = [
        row["count"]
        for row in exploded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_001
    assert max(partition_sizes) < 30_000


def test_lookup_join_matches_on_all_keys_but_shuffles_on_one(spark):
    left = (
        spark.range(40)
        .selectExpr("id % 5 AS key", "id % 3 AS period", "id")
        .repartition("key")
    )
    right = spark.range(10).selectExpr(
        "id % 4 AS key", "nullif(id % 3, 2) AS period", "id AS other"
    )
    joined_df = join_by_lookup(left, right, "key", F.col("period"), ["other"])
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert_same_rows(joined_df, left.join(right, ["key", "period"]))


def test_lookup_join_array_indexing_handles_gaps_and_out_of_bounds(spark):
    left = spark.range(-6, 30).selectExpr(
        "explode(array(1, 2, 3)) AS key", "nullif(id, 29) AS period"
    )
    values_sql = "(1, -3, 'a'), (1, 4, 'b'), (1, 4, NULL), (1, 4, 'b'), (1, 5, 'c'), (1, 20, 'd')"
    right = spark.sql(
        f"VALUES {values_sql}, (2, 7, 'e'), (3, NULL, 'f'), (NULL, 7, 'g') AS t(key, period, name)"
    )
    joined_df = join_by_lookup(left, right, "key", F.col("period"), ["name"])
    assert "map" not in get_physical_plan(joined_df).lower()
    assert_same_rows(joined_df, left.join(right, ["key", "period"]))
