from pyspark.sql import functions as F

from basketwave.llm.lookups import salted_left_join


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr("id", "if(id % 3 = 0, id, NULL) AS key")
    lookup_df = session.sql("VALUES (NULL, 'hot'), (3L, 'rare') AS t(key, answer)")
    joined_df = salted_left_join(
        skewed_df.withColumn("wide", F.lit("text")),
        lookup_df,
        ["key"],
        "id",
        outline=skewed_df,
    )
    assert dict(joined_df.groupBy("answer").count().collect()) == {
        "hot": 6000,
        "rare": 1,
        None: 2999,
    }
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id(), "answer")
            .count()
            .collect()
        )
        < 2000
    )
