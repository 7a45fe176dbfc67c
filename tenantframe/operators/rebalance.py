"""Plans whole-tenant moves to shards with free capacity, to relieve overloaded shards or meet data residency rules.

Planning is iterative. In each pass, every overloaded shard selects move candidates from its tenants that still fit
elsewhere: the smallest one that alone brings it within capacity, or else just enough of the largest. Candidates and
free capacity are hash-partitioned into pools of bounded size, and each pool is bin-packed independently. Unassigned
candidates are retried in the next pass if they still fit on some shard.

Free capacity only decreases, so a shard never moves more tenants than the shortest largest-first prefix that covers
its excess, and no move is redundant. Planning ends only when no candidates remain, so no feasible move is missed.
"""

import bisect
import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit

from tenantframe.functions.numbers import coalesce_zero
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import (
    descending_key,
    running_sum,
    with_running_aggregates,
)
from tenantframe.operators.replay import replay
from tenantframe.operators.sharding import normalize_jurisdiction
from tenantframe.operators.tenants import count_rows_per_tenant, join_tenant_metrics
from tenantframe.session import create_small_dataframe
from tenantframe.sources.workspace import materialize

POOL_SIZE = 50_000

_MOVES_SCHEMA = (
    "tenant_id bigint, row_count bigint, from_shard_id bigint, to_shard_id bigint"
)


def plan_rebalance(
    tenants_df: DataFrame,
    shards_df: DataFrame,
    rows_df: DataFrame,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return the row count, current shard and target shard of every tenant on a shard in ``shards_df``.

    The plan is deterministic: it depends only on the arguments, not on the cluster or its configuration.
    """
    assigned_df = lookup(
        tenants_df.select("tenant_id", "shard_id"), shards_df, "shard_id", "semi"
    )
    tenant_sizes_df = materialize(
        join_tenant_metrics(assigned_df, count_rows_per_tenant(rows_df))
    )
    loads_df = tenant_sizes_df.groupBy("shard_id").agg(F.sum("row_count").alias("load"))
    balances_df = (
        shards_df.filter("jurisdiction IS NOT NULL")
        .join(loads_df, "shard_id", "left")
        .selectExpr(
            "shard_id",
            "jurisdiction",
            "capacity_rows - coalesce(load, 0) AS room",
            "room >= 0 AS receives",
        )
    )

    remaining_df, move_dfs = tenant_sizes_df, []
    for pass_no in itertools.count():
        balances_df = materialize(balances_df)
        candidates_df = materialize(_select_move_candidates(remaining_df, balances_df))
        if candidates_df.isEmpty():
            break
        moves_df = materialize(
            _assign_target_shards(
                candidates_df, balances_df.filter("receives"), pass_no, pool_size
            )
        )
        move_dfs.append(moves_df)
        balances_df = _apply_moves_to_balances(balances_df, moves_df)
        remaining_df = tenant_sizes_df.join(union_all(move_dfs), "tenant_id", "anti")
    unmoved_df = remaining_df.selectExpr(
        "tenant_id", "row_count", "shard_id AS from_shard_id", "shard_id AS to_shard_id"
    )
    return union_all([unmoved_df, *move_dfs])


def plan_relocation(
    tenants_df: DataFrame,
    shards_df: DataFrame,
    rows_df: DataFrame,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return the row count, current shard, ``misplaced`` flag and target shard of every tenant.

    A tenant is misplaced if it specifies a jurisdiction and its shard is not known to be in it. It is left in place
    only if no shard there has enough free capacity. Outgoing moves free no capacity, because the source rows remain
    until the move completes.
    """
    directory_df = tenants_df.select(
        "tenant_id", "shard_id", normalize_jurisdiction().alias("jurisdiction")
    )
    tenant_sizes_df = materialize(
        join_tenant_metrics(directory_df, count_rows_per_tenant(rows_df))
    )
    loads_df = tenant_sizes_df.groupBy("shard_id").agg(F.sum("row_count").alias("load"))
    balances_df = shards_df.withColumn("jurisdiction", normalize_jurisdiction()).join(
        loads_df, "shard_id", "left"
    )
    balances_df = materialize(
        balances_df.selectExpr(
            "shard_id", "jurisdiction", "capacity_rows - coalesce(load, 0) AS room"
        )
    )
    flagged_df = lookup(tenant_sizes_df, balances_df, ["shard_id", "jurisdiction"])
    flagged_df = flagged_df.withColumn(
        "misplaced", expr("jurisdiction IS NOT NULL AND room IS NULL")
    ).drop("room")

    candidates_df = flagged_df.filter("misplaced")
    move_dfs = [create_small_dataframe(tenants_df.sparkSession, [], _MOVES_SCHEMA)]
    for pass_no in itertools.count():
        max_free_df = balances_df.groupBy("jurisdiction").agg(
            F.max("room").alias("widest")
        )
        candidates_df = materialize(
            lookup(candidates_df, max_free_df, "jurisdiction")
            .filter("row_count <= widest")
            .drop("widest")
        )
        if candidates_df.isEmpty():
            break
        move_dfs.append(
            moves_df := materialize(
                _assign_target_shards(candidates_df, balances_df, pass_no, pool_size)
            )
        )
        balances_df = materialize(
            _apply_moves_to_balances(
                balances_df,
                moves_df.withColumn("from_shard_id", lit(None).cast("bigint")),
            )
        )
        candidates_df = candidates_df.join(moves_df, "tenant_id", "anti")
    return flagged_df.join(
        union_all(move_dfs).select("tenant_id", "to_shard_id"), "tenant_id", "left"
    ).selectExpr(
        "tenant_id",
        "misplaced",
        "row_count",
        "shard_id from_shard_id",
        "coalesce(to_shard_id, shard_id) to_shard_id",
    )


def _select_move_candidates(
    remaining_df: DataFrame, balances_df: DataFrame
) -> DataFrame:
    """Select the next tenants to move off each overloaded shard."""
    max_free_df = (
        balances_df.filter("receives")
        .groupBy("jurisdiction")
        .agg(F.max("room").alias("widest_room"))
    )
    overloaded_df = lookup(
        balances_df.filter("room < 0"), max_free_df, "jurisdiction", "inner"
    )
    movable_df = lookup(remaining_df, overloaded_df, "shard_id", "inner").filter(
        "row_count BETWEEN 1 AND widest_room"
    )
    priority_order = [
        expr("row_count < -room"),
        expr("if(row_count < -room, -row_count, row_count)"),
        "tenant_id",
    ]
    cumulative_df = with_running_aggregates(
        movable_df, ["shard_id"], priority_order, {"shed": running_sum("row_count")}
    )
    return cumulative_df.filter("shed - row_count < -room").select(
        "jurisdiction", "shard_id", "tenant_id", "row_count"
    )


def _assign_target_shards(
    candidates_df: DataFrame, targets_df: DataFrame, pass_no: int, pool_size: int
) -> DataFrame:
    """Hash-partition candidates and target shards into pools, salted by pass number, and bin-pack each pool."""
    demand_df = candidates_df.groupBy("jurisdiction").agg(
        count("*").alias("offers"),
        F.min("row_count").alias("smallest"),
        F.max("row_count").alias("largest"),
    )
    eligible_df = lookup(targets_df, demand_df, "jurisdiction", "inner").filter(
        "room >= smallest"
    )
    pool_count = ceil((count("*") + F.max("offers")) / pool_size)
    pool_counts_df = eligible_df.groupBy("jurisdiction").agg(pool_count.alias("pools"))

    # A shard with ample free capacity splits it across several pools; each share still fits the largest candidate.
    shares_df = (
        lookup(eligible_df, pool_counts_df, "jurisdiction")
        .withColumn(
            "shares", expr("greatest(1, least(pools, room div greatest(largest, 1)))")
        )
        .selectExpr("*", "explode(sequence(1, shares)) AS share")
        .selectExpr(
            "jurisdiction",
            f"(pmod(xxhash64({pass_no}, 'shard', shard_id), pools) + share) % pools AS pool",
            "shard_id",
            "room div shares AS row_count",
        )
    )
    pooled_df = lookup(candidates_df, pool_counts_df, "jurisdiction").withColumn(
        "pool", expr(f"pmod(xxhash64({pass_no}, tenant_id), pools)")
    )
    order_by = [col("tenant_id").isNotNull(), descending_key("row_count"), "tenant_id"]
    input_cols = ["tenant_id", "shard_id", "row_count"]
    return replay(
        union_all([pooled_df, shares_df]),
        ["jurisdiction", "pool"],
        order_by,
        input_cols,
        _pack_best_fit,
        _MOVES_SCHEMA,
    )


def _pack_best_fit(_pool: tuple, members: Iterator[tuple]) -> Iterator[tuple]:
    """Collect a pool's target shards, then assign its candidates using best-fit decreasing bin packing."""
    bins = []
    for tenant_id, shard_id, size in members:
        if tenant_id is None:
            bisect.insort(bins, (size, shard_id))
        elif (best_fit_index := bisect.bisect_left(bins, (size,))) < len(bins):
            free_capacity, target_shard_id = bins.pop(best_fit_index)
            bisect.insort(bins, (free_capacity - size, target_shard_id))
            yield tenant_id, size, shard_id, target_shard_id


def _apply_moves_to_balances(balances_df: DataFrame, moves_df: DataFrame) -> DataFrame:
    deltas_df = moves_df.selectExpr(
        "stack(2, from_shard_id, row_count, to_shard_id, -row_count) AS (shard_id, freed)"
    )
    net_deltas_df = deltas_df.groupBy("shard_id").agg(F.sum("freed").alias("freed"))
    updated_df = balances_df.join(net_deltas_df, "shard_id", "left").withColumn(
        "room", col("room") + coalesce_zero("freed")
    )
    return updated_df.drop("freed")
