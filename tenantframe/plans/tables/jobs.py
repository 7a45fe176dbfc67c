"""Jobs that build, load, copy and profile tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, when

from tenantframe.functions.numbers import abs_remainder, try_narrow_cast, coalesce_zero
from tenantframe.operators import profiling
from tenantframe.operators.constraints import overwrite_with_primary_key
from tenantframe.operators.joins import lookup
from tenantframe.operators.ordered import descending_key, with_row_number, top_n_per_key
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.generate import SLOT_COUNT, generate_tenant_table
from tenantframe.sources.layout import ClusteredLayout, Layout
from tenantframe.sources.table import JobOutputs, write_with_quarantine


def build_tenant_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows: int | None = None,
    tenants: int = SLOT_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Build a load-test table of numbered rows, keyed and ordered by tenant.

    ``rows`` defaults to the row count of the shared table.
    """
    if rows is None:
        rows = FleetExport(spark, data_dir)["tenant_rows"].count()
    table = JobOutputs(spark, out_dir).table("numbered_rows")
    return overwrite_with_primary_key(
        table, generate_tenant_table(spark, rows, tenants, seed), "tenant_id", "row_no"
    )


def load_tenant_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load the row export into a table clustered by tenant, quarantining invalid rows with a reason."""
    fleet = FleetExport(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    rows = fleet.verified("tenant_rows")
    enriched_rows = lookup(
        rows,
        fleet["tenants"].selectExpr("tenant_id", "true AS tenant_listed"),
        "tenant_id",
    )
    enriched_rows = lookup(
        enriched_rows,
        fleet["shards"].selectExpr("shard_id", "true AS shard_listed"),
        "shard_id",
    )
    quarantine_reason = (
        when(col("tenant_listed").isNull(), "unknown_tenant")
        .when(col("shard_listed").isNull(), "unknown_shard")
        .when(col("quantity") < 0, "negative_quantity")
    )
    stored_df = write_with_quarantine(
        enriched_rows.select(*rows.columns, quarantine_reason.alias("reason")),
        col("reason").isNotNull(),
        outputs.table("loaded_rows"),
        outputs.table("quarantined_rows"),
        ClusteredLayout("tenant_id", "row_id"),
    )
    outcome_expr = "if(reason IS NULL, 'loaded', 'quarantined') AS outcome"
    return stored_df.selectExpr(
        "row_id",
        "tenant_id",
        "shard_id",
        "content_text",
        "row_version",
        outcome_expr,
        "reason",
    )


def covering_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sorted projection of the active rows that serves tenant lookups without reading the base table."""
    active_rows = FleetExport(spark, data_dir)["tenant_rows"].filter(
        "row_state = 'active'"
    )
    projection = active_rows.select(
        "row_id", "tenant_id", "updated_at", "ref_code", "quantity"
    )
    layout = ClusteredLayout("tenant_id", desc_nulls_last("updated_at"), "row_id")
    return (
        JobOutputs(spark, out_dir)
        .table("active_rows_by_tenant")
        .replace(projection, layout)
    )


def top_rows_per_tenant(
    spark: SparkSession, data_dir: str, tenant_id: int | None = None, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` rows for each tenant in the directory, or only for ``tenant_id`` if given."""
    fleet = FleetExport(spark, data_dir)
    rows = fleet["tenant_rows"].select(
        "tenant_id", "row_id", "row_version", "content_text"
    )
    if tenant_id is not None:
        rows = rows.filter(col("tenant_id") == tenant_id)
    latest_rows = top_n_per_key(
        rows, ["tenant_id"], [descending_key("row_version"), "row_id"], count
    )
    matched_rows = latest_rows.join(fleet["tenants"], "tenant_id", "semi")
    return matched_rows.select(
        "tenant_id", "rank_no", "row_id", "row_version", "content_text"
    )


def export_newest_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the whole table in descending row version order, with consecutive row numbers."""
    rows = FleetExport(spark, data_dir)["tenant_rows"].select(
        "row_id", "tenant_id", "row_version"
    )
    numbered_rows = with_row_number(rows, [descending_key("row_version"), "row_id"])
    # Row numbering leaves the partitions in order, so the output files are globally sorted without a second shuffle.
    return (
        JobOutputs(spark, out_dir)
        .table("rows_newest_first")
        .replace(numbered_rows, Layout("row_no"))
    )


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "tenant_rows"
) -> DataFrame:
    """Profile each column of a table by data type, null count and maximum value length."""
    return profiling.profile_columns(FleetExport(spark, data_dir)[table])


def outlier_tenants_per_shard(
    spark: SparkSession, data_dir: str, factor: float = 2
) -> DataFrame:
    """Find tenants with far more rows than their shard's mean, since this skew causes cardinality misestimates."""
    return profiling.find_outlier_keys(
        FleetExport(spark, data_dir)["tenant_rows"], "tenant_id", factor, ["shard_id"]
    )


def convert_number_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``quantity`` to narrower types, defaulting nulls to zero and flagging values that would overflow."""
    quantity = coalesce_zero("quantity")
    small_quantity = try_narrow_cast(quantity, "smallint")
    return FleetExport(spark, data_dir)["tenant_rows"].select(
        "row_id",
        small_quantity.isNull().alias("overflows"),
        small_quantity.alias("small_quantity"),
        (quantity != 0).alias("has_quantity"),
        abs_remainder(quantity, SLOT_COUNT).alias("bucket_no"),
    )
