import itertools
import random

import pytest
from pyspark.sql import functions as F

from fishplate.operators import joins
from fishplate.operators.components import connected_components
from fishplate.operators.ranking import with_row_number
from fishplate.runtime import limits
from tests.support import assert_rows_equal, collect_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share one hot key and a few have a null key."""
    return spark.range(400, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 31, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, tight_limits, how):
    lookup_df = spark.range(20).selectExpr("id AS key", "id * 10 AS value")
    assert_rows_equal(
        joins.Lookup.of(lookup_df).join_onto(skewed, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, tight_limits):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = joins.salted_join(skewed, spark.range(20).toDF("key"), ["key"])
        partition_ids = {
            row.task
            for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
            if row.key == 0
        }
    assert len(partition_ids) > 2


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(spark):
    df = spark.range(10).selectExpr("id", "repeat('x', if(id = 0, 5000, 1)) AS remark")
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 1000}):
        parts = joins.Lookup.parts(
            df, [F.expr("id = 0"), F.expr("id > 0"), F.lit(False)]
        )
    assert [part.is_small for part in parts] == [False, True, True]


def test_tiled_join_bounds_tile_size_and_emits_each_pair_once(
    spark, skewed, tight_limits
):
    left_df, right_df = joins.tile(skewed, skewed.filter("id < 100"), ["key"], "id")
    pairs_df = left_df.join(
        right_df.withColumnRenamed("id", "other"), ["key", *joins.TILE_KEYS]
    ).select("id", "other")
    assert_rows_equal(
        pairs_df,
        collect_rows(
            skewed.join(skewed.filter("id < 100").toDF("other", "key"), "key").drop(
                "key"
            )
        ),
    )
    assert (
        left_df.groupBy("key", *joins.TILE_KEYS).count().agg(F.max("count")).first()[0]
        <= 24
    )


def test_cross_join_axes_returns_cartesian_product(spark):
    cells_df = joins.cross_join_axes(
        spark.range(7).toDF("row"), spark.range(5).toDF("column")
    )
    assert_rows_equal(cells_df, itertools.product(range(7), range(5)))


def test_rows_are_numbered_within_groups(spark, skewed, any_limits):
    expected = []
    for _, group in itertools.groupby(
        sorted(collect_rows(skewed), key=lambda r: (str(r[1]), -r[0])), lambda r: r[1]
    ):
        expected += [(*row, number) for number, row in enumerate(group, 1)]
    assert_rows_equal(
        with_row_number(skewed, [F.desc("id")], "number", within=["key"]), expected
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [("first", a, b) for a, b in itertools.pairwise(chain)]
    edges += [
        ("first", 50, 51),
        ("first", 51, 50),
        ("first", 60, 60),
        ("second", 1, 2),
        ("second", 3, 2),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "graph string, node int, root int"),
        within=["graph"],
    )
    other_components = [("first", 51, 50), ("second", 2, 1), ("second", 3, 1)]
    assert_rows_equal(
        roots_df, [("first", node, 0) for node in range(1, 40)] + other_components
    )
