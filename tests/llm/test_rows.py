"""Test skew-aware joins, prefix sums and connected components."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from fitloom.llm.components import connected_components
from fitloom.llm.prefix_sums import with_prefix_sums
from fitloom.llm.rows import join_groups
from tests.llm.brute_force import find_connected_components


def test_join_distributes_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(6000).withColumn("k", expr("IF(id < 4000, 0, id)"))
    groups_df = spark.createDataFrame(
        [(0, 4000, "hot"), (5000, 1, "cold")], "key long, size long, label string"
    )
    joined = (
        join_groups(skewed_df, groups_df, "k", spread_by="id")
        .select("group.label", spark_partition_id())
        .collect()
    )
    assert Counter(label for label, _ in joined) == {"hot": 4000, "cold": 1, None: 1999}
    assert max(Counter(partition_id for _, partition_id in joined).values()) < 1800


def test_prefix_sums_accumulate_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    prefix_sums_df = with_prefix_sums(
        spark.range(500).repartition(3).withColumn("w", col("id")), ["id"], "w"
    )
    assert sorted(map(tuple, prefix_sums_df.collect())) == [
        (n, n, n, sum(range(n)), sum(range(500))) for n in range(500)
    ]


@pytest.mark.parametrize("shape", ["none", "path_star_and_clumps"])
def test_connected_components_match_graph_search(spark, shape):
    rng = random.Random(1)
    path = rng.sample(range(-40, 40), 80)
    star_edges = [(999, leaf) for leaf in range(500, 800)]
    random_edges = [rng.sample(range(1000, 1300), 2) for _ in range(200)]
    edges = (
        []
        if shape == "none"
        else [
            tuple(sorted(edge))
            for edge in [
                *zip(path, path[1:]),
                *star_edges,
                *random_edges,
                *random_edges,
            ]
        ]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "low long, high long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components(edges).items()
    )
