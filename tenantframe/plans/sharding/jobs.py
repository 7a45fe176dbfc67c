"""Jobs that assign tenants and their rows to shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tenantframe.operators import sharding
from tenantframe.operators.rebalance import POOL_SIZE, plan_rebalance, plan_relocation
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.layout import KeyPartitionedLayout
from tenantframe.sources.table import JobOutputs, write_with_quarantine
from tenantframe.sources.workspace import materialize


def route_writes_to_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each queued write to its tenant's shard, and quarantine unroutable writes.

    The ``routed_writes`` table is partitioned by shard; read one partition with ``read_key("shard_id", id)``.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    stored_df = write_with_quarantine(
        sharding.route(
            fleet["row_writes"].distinct(),
            sharding.get_home_shards(fleet["tenants"], fleet["shards"]),
        ),
        col("outcome") != "routed",
        outputs.table("routed_writes"),
        outputs.table("unrouted_writes"),
        KeyPartitionedLayout("shard_id", "write_at", "write_id"),
    )
    return stored_df.select("write_id", "tenant_id", "shard_id", "outcome")


def split_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants whose rows span more than one shard."""
    return sharding.find_split_tenants(FleetExport(spark, data_dir)["tenant_rows"])


def move_rows_to_home_shard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move misplaced rows to their tenant's home shard, restoring the one-shard-per-tenant invariant."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    move_results = sharding.move_home(
        fleet.checkout("tenant_rows", outputs),
        sharding.get_home_shards(fleet["tenants"], fleet["shards"]),
        outputs.table("staged_placement"),
        fleet.batch("move_home", "tenant_rows", "tenants", "shards"),
    )
    return move_results.select(
        "row_id", "tenant_id", "old_shard_id", "shard_id", "row_version", "outcome"
    )


def tenant_colocation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tenants whose rows depend on each other, since atomic transactions require them to share a shard."""
    return sharding.compute_colocation_groups(
        FleetExport(spark, data_dir)["tenant_rows"]
    )


def shard_rebalance_plan(
    spark: SparkSession, data_dir: str, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Plan moves of whole tenants off over-capacity shards, keeping each tenant within its jurisdiction."""
    fleet = FleetExport(spark, data_dir)
    return plan_rebalance(
        fleet["tenants"], fleet["shards"], fleet["tenant_rows"], pool_size
    )


def relocate_tenants_to_jurisdiction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Move tenants hosted outside their jurisdiction to a compliant shard with spare capacity.

    Rows and the tenant directory are updated together. Tenants that could not move are listed in ``tenants_without_room``.
    """
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    table = fleet.checkout("tenant_rows", outputs)
    plan = materialize(
        plan_relocation(
            fleet["tenants"], fleet["shards"], fleet["tenant_rows"], pool_size
        )
    )
    is_same_shard = expr("from_shard_id <=> to_shard_id")
    outputs.table("tenants_without_room").replace(
        plan.filter(col("misplaced") & is_same_shard)
    )
    batch = fleet.batch("relocate", "tenant_rows", "tenants", "shards")
    sharding.move_tenants(table, fleet["tenants"], plan.filter(~is_same_shard), batch)

    row_counts = table.read().groupBy("tenant_id", "shard_id").count()
    home_shards = table.read_companion(sharding.TENANT_DIRECTORY_TABLE).join(
        row_counts, ["tenant_id", "shard_id"], "left"
    )
    actual_placement = home_shards.selectExpr(
        "tenant_id", "shard_id AS to_shard_id", "coalesce(count, 0) AS rows_at_home"
    )
    return plan.drop("to_shard_id").join(actual_placement, "tenant_id")
