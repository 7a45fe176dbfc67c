"""Per-tenant metric helpers shared by many reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tenantframe.functions.numbers import coalesce_zero


def count_rows_per_tenant(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.groupBy("tenant_id").agg(count("*").alias(name))


def join_tenant_metrics(tenants: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join DataFrames with one row per tenant onto ``tenants``, filling missing metrics with zero."""
    for metric_df in metric_dfs:
        zero_filled = {
            name: coalesce_zero(name)
            for name in metric_df.columns
            if name != "tenant_id"
        }
        tenants = tenants.join(metric_df, "tenant_id", "left").withColumns(zero_filled)
    return tenants
