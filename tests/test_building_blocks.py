"""Skew-safe joins, windows and graph traversals match their naive equivalents and split hot keys."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    last,
    lit,
    sort_array,
    struct,
)

from tenantframe.operators import graph, ordered
from tenantframe.operators.joins import find_missing_items, lookup
from tenantframe.operators.replay import replay
from tenantframe.operators.slicing import slice_hot_groups
from tenantframe.session import create_small_dataframe
from tests.support import at, get_executed_plan, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def events(strained):
    """Skewed events with two hot keys (one null), ties and nulls in the sort column, and null values."""
    rng = random.Random(1)
    rows = [
        (
            event_id,
            rng.choice(["hot", "hot", None, None, f"cold {rng.randrange(40)}"]),
            rng.choice([None, at(1), at(rng.randrange(50) / 1e6)]),
            rng.choice([None] * 20 + [rng.randrange(-50, 50)]),
        )
        for event_id in range(1500)
    ]
    return create_small_dataframe(
        strained, rows, "id bigint, key string, time timestamp_ntz, value int"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_window(events, keys):
    order_by = ["time", ordered.descending_key("id")]
    aggregates = {
        "count": ordered.running_count(),
        "sum": ordered.running_sum("value"),
        "max": ordered.running_max("value"),
        "last": ordered.last_non_null("value"),
        "previous": ordered.last_non_null(struct("value"), include_current=False),
    }
    window = Window.partitionBy(*keys).orderBy("time", desc("id"))
    window_functions = [
        F.row_number(),
        F.sum("value"),
        F.max("value"),
        last("value", True),
        lag(struct("value")),
    ]
    result_df = ordered.with_running_aggregates(events, keys, order_by, aggregates)
    assert "_slice" in get_executed_plan(result_df)
    assert collect_sorted(result_df) == collect_sorted(
        events.select("*", *(function.over(window) for function in window_functions))
    )


def test_unrepresentative_sample_does_not_change_row_numbers(events):
    unrepresentative_df = events.withColumns(
        {"id": col("id") * 1000, "time": lit(None).cast("timestamp_ntz")}
    )
    numbered_df = ordered.with_row_number(
        events, ["time", "id"], keys=["key"], like=unrepresentative_df
    )
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    assert collect_sorted(numbered_df) == collect_sorted(
        events.select("*", expected_row_number)
    )


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    sliced_df = slice_hot_groups(df, ["key"], ["id"]).number(df, "slice")
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 25_000
    )


def test_uniformly_distributed_keys_are_not_sliced(spark):
    assert (
        slice_hot_groups(
            spark.range(600_000).selectExpr("id", "id % 5000 AS key"), ["key"], ["id"]
        )
        is None
    )


def test_global_row_number_avoids_single_partition(spark):
    assert "SinglePartition" not in get_executed_plan(
        ordered.with_row_number(spark.range(5000), ["id"])
    )


def test_row_numbers_are_deterministic_after_shuffle_output_loss(spark):
    numbered_df = ordered.with_row_number(
        spark.range(20_000).selectExpr("xxhash64(id) AS key").distinct(), ["key"]
    )
    first_run = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.collect() == first_run == sorted(first_run)


def test_as_of_join_picks_latest_state_and_breaks_ties_by_highest_id(frame):
    states_df = frame(
        "k int, t int, id int", (1, 5, 1), (1, 5, 2), (1, 9, 0), (2, 1, 3)
    ).withColumn("v", col("id"))
    queries_df = frame(
        "k int, t int, n int", (1, 4, 1), (1, 5, 2), (1, 8, 3), (1, 9, 4), (3, 9, 5)
    )
    joined_df = ordered.as_of_join(
        queries_df, states_df, ["k"], ["t", "n"], ["t", "id"], "v"
    )
    assert collect_sorted(joined_df, "n", "v") == [
        (1, None),
        (2, 2),
        (3, 2),
        (4, 0),
        (5, None),
    ]


@pytest.mark.parametrize("count", [3, 1100])
def test_top_n_per_key(strained, count):
    df = strained.range(3000).selectExpr("id", "id % 2 AS key")
    assert collect_sorted(ordered.top_n_per_key(df, ["key"], ["id"], count)) == [
        (n, n % 2, n // 2 + 1) for n in range(2 * count)
    ]


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_executed_plan(
        lookup(df, df.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("item_count", [0, 1, 64, 130])
def test_missing_items_are_complement_of_existing_items(frame, item_count):
    rng = random.Random(item_count)
    all_pairs = set(itertools.product([1, 2, 3], range(1, item_count + 1)))
    existing_pairs = [
        (owner, item)
        for owner, item in sorted(all_pairs)
        if owner == 1 or (owner == 2 and rng.random() < 0.7)
    ]
    missing_df = find_missing_items(
        frame("o int", (1,), (2,), (3,)),
        frame("o int, i bigint", *existing_pairs, *existing_pairs),
        "o",
        "i",
        item_count,
    )
    assert collect_sorted(missing_df) == sorted(all_pairs - set(existing_pairs))


def test_replay_streams_complete_groups_in_order_across_batches(events):
    def add_row_numbers(key, rows):
        return ((*key, *row, row_number) for row_number, row in enumerate(rows, 1))

    schema = "key string, id bigint, time timestamp_ntz, value int, place int"
    replayed_df = replay(
        events,
        ["key"],
        ["time", "id"],
        ["id", "time", "value"],
        add_row_numbers,
        schema,
    )
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    assert collect_sorted(replayed_df) == collect_sorted(
        events.select("key", "id", "time", "value", expected_row_number)
    )


@pytest.mark.parametrize("length", [3, 4, 5, 300])
def test_finds_nearest_marked_ancestor_and_omits_unmarked_cycles(frame, length):
    chain = [(n, n - 1, n == 0) for n in range(length)]
    marked_cycle = [(1000, 1001, True), (1001, 1002, False), (1002, 1000, True)]
    unmarked = [
        (2000, 2001, False),
        (2001, 2000, False),
        (2002, 2002, False),
        (2003, None, False),
        (2004, 9999, False),
    ]
    nodes_df = frame(
        "node bigint, parent bigint, marked boolean", *chain, *marked_cycle, *unmarked
    )
    expected = [(n, 0, n) for n in range(length)] + [
        (1000, 1000, 0),
        (1001, 1002, 1),
        (1002, 1002, 0),
    ]
    assert collect_sorted(graph.find_nearest_marked_ancestor(nodes_df)) == expected


def test_follow_chains_visits_only_nodes_reachable_from_start_nodes(frame):
    edges_df = frame(
        "node bigint, next bigint",
        *[(n, n + 3) for n in range(60)],
        (60, None),
        (-1, 30),
    )
    visited_df = graph.follow_chains(frame("node bigint", (0,), (50,), (99,)), edges_df)
    assert [node for (node,) in collect_sorted(visited_df)] == sorted(
        [*range(0, 61, 3), *range(50, 63, 3), 99]
    )


def test_finds_connected_components_spanning_partitions(strained):
    rng = random.Random(2)
    node_ids = rng.sample(range(-5000, 5000), 4000)
    path = node_ids[:3000]
    star = node_ids[3000:3900]
    pairs = list(itertools.batched(node_ids[3900:], 2))
    edges = [*itertools.pairwise(path), *((max(star), leaf) for leaf in star), *pairs]
    edges_df = create_small_dataframe(
        strained, edges, "a bigint, b bigint"
    ).repartition(8)
    components_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sort_rows(tuple(row[1]) for row in components_df.collect()) == sort_rows(
        tuple(sorted(component)) for component in [path, star, *pairs]
    )
