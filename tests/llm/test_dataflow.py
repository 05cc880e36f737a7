import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from sensorweir.llm.dataflow import salted_join_groups, with_next_value
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe


def test_salted_join_spreads_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 9000, 1, 32).withColumn("key", col("id") * (col("id") % 2))
    joined = salted_join_groups(
        df, df.groupBy("key").agg(F.count("*").alias("size")), "key"
    )
    rows_per_task = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 9000 and max(rows_per_task) < 1500


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        [None, None, -(2**63) + 1, 3, 3, 3, *range(10, 900, 3), 2**62 + 1, 2**62 + 3],
    ],
    ids=["empty", "single", "many"],
)
def test_with_next_value_returns_lead_with_wraparound(spark, keys):
    rows = list(zip(keys, range(len(keys))))
    df = with_conflicting_columns(
        make_dataframe(spark, "id bigint, place int", rows).repartition(3)
    )
    assert_same_rows(
        with_next_value(df, "id", "place", "place", "following").select(
            "id", "place", "following"
        ),
        [(key, position, (position + 1) % len(rows)) for key, position in rows],
    )
