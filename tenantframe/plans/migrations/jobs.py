"""Jobs that migrate the shared table's schema while keeping it readable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tenantframe.operators import constraints, evolution
from tenantframe.operators.evolution import Backfill
from tenantframe.operators.versioning import add_row_version
from tenantframe.plans.migrations import columns
from tenantframe.sources.fleet import FleetExport
from tenantframe.sources.layout import ClusteredLayout
from tenantframe.sources.table import JobOutputs


def online_schema_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full schema migration, rewriting the table only once to add the column with a computed default."""
    table = FleetExport(spark, data_dir).checkout(
        "tenant_rows", JobOutputs(spark, out_dir)
    )
    constraints.drop_constraints(table, "pk_row_id", "always_true")
    evolution.drop_columns(table, "filler", "c1", "c2", "c3", "data_version")

    pk_constraint = constraints.primary_key("pk_row_id", "row_id")
    evolution.rewrite_with_column(
        table, columns.FILLER_FIELD, pk_constraint, layout=ClusteredLayout("row_id")
    )

    evolution.add_column(table, "c1", "int")
    evolution.widen_column(table, "c1", "bigint")
    evolution.add_column(table, "c2", "int", default="0", required=True)
    evolution.add_column(table, "c3", "int", default="0", required=True)
    evolution.drop_default(table, "c3")
    evolution.widen_column(table, "c3", "bigint")

    add_row_version(table, "data_version", key="row_id")
    constraints.add_constraints(table, constraints.check("always_true", "1 = 1"))
    constraints.validate_constraints(table, names=["always_true"])
    return table.read().selectExpr(
        "row_id",
        "quantity",
        "left(filler, 36) AS filler_id",
        "length(filler) AS filler_length",
        "c1",
        "c2",
        "c3",
        "data_version",
    )


def expand_contract_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the legacy string amount with integer cents, keeping both until the new column is verified.

    Returns each value's conversion status, read from the table version that had both columns.
    """
    outputs = JobOutputs(spark, out_dir)
    swap = columns.build_amount_to_cents_swap(
        FleetExport(spark, data_dir).checkout("tenant_rows", outputs)
    )
    quarantine_table = outputs.table("unconvertible_amounts")
    expanded_df = swap.expand()
    swap.verify()
    swap.set_aside(quarantine_table)
    swap.contract(quarantine_table)
    conversion_status_sql = """
        CASE WHEN amount_text IS NULL THEN 'no_value'
             WHEN amount_cents IS NULL THEN 'unconvertible'
             WHEN back_text = amount_text THEN 'exact'
             ELSE 'reformatted' END"""
    round_trip_df = expanded_df.select(
        "row_id", "amount_text", "amount_cents", expr(swap.backward).alias("back_text")
    )
    return round_trip_df.withColumn("verdict", expr(conversion_status_sql))


def resumable_column_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_batches: int = 4,
    batch_bytes: int = evolution.BATCH_BYTES,
    batches_per_sitting: int = 2,
) -> DataFrame:
    """Backfill two required columns in bounded batches, stopping every few batches and resuming from stored state."""
    outputs = JobOutputs(spark, out_dir)
    _, part_bytes = FleetExport(spark, data_dir).checkout_in_parts(
        "tenant_rows", outputs, "row_id", min_batches
    )
    new_fields = (columns.CONTENT_LENGTH_FIELD, columns.ROW_TOKEN_FIELD)
    while True:
        backfill = Backfill(
            outputs.table("tenant_rows"),
            *new_fields,
            batch_bytes=min(batch_bytes, part_bytes)
        )
        if not backfill.pending():
            return backfill.finish().select(
                "row_id", "content_length", "row_version", "row_token"
            )
        backfill.run(batches_per_sitting)
