"""Physical-plan checks over every job that only reads."""

import inspect

import pytest

from gatehouse.plans import  sessions
from gatehouse.sources.tables import read_state
from tests.support import spark_rows, table_folder


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_columns_they_need(spark):
    plan = physical_plan(sessions.extract_tokens(spark, table_folder("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,auth_header:string,query_token:string>" in plan


def test_results_do_not_depend_on_input_partitioning(spark):
    from gatehouse.operators import directory as ops

    state = read_state(spark, table_folder("sf0.01"))
    spread = state.replace(users=state.users.repartition(7), grants=state.grants.repartition(3))
    assert spark_rows(ops.user_directory(spread)) == spark_rows(ops.user_directory(state))


def test_hot_keys_are_split_off_without_changing_the_result(spark):
    from pyspark.sql import functions as F

    from gatehouse.operators.joins import hot_keys, split_hot_join

    left = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("seq"))
    right = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3)], "key string, v int")
    hot = hot_keys(left.select("key"), fraction=0.5, min_sampled=200)
    assert hot == ["hot"]
    for how in ("left", "inner"):
        split = split_hot_join(left, right, "key", how, hot)
        assert spark_rows(split.select("seq", "key", "v")) == spark_rows(
            left.join(right, "key", how).select("seq", "key", "v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spread = split_hot_join(left, right.hint("merge"), "key", "left", hot)
    parts = spread.where("key IS NULL").select(F.spark_partition_id()).distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1 and physical_plan(spread).count("Range (") == 1
