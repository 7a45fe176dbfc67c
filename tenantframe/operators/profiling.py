"""Data profiling: column statistics and key skew, computed from a table's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
)

from tenantframe.operators.joins import lookup


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null count and, for strings, maximum length in code points, in a single scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("type_name"),
            count("*").alias("row_count"),
            count_if(df[f"`{name}`"].isNull()).alias("null_count"),
            (F.max(length(f"`{name}`")) if dtype == "string" else lit(None))
            .cast("int")
            .alias("max_length"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_outlier_keys(
    df: DataFrame, key: str, factor: float, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return values of ``key`` whose row count exceeds ``factor`` times the mean, overall or per group."""
    counts_df = df.groupBy(*group_by, key).agg(count("*").alias("row_count"))
    totals_struct = struct(F.sum("row_count").alias("rows"), count("*").alias("keys"))
    totals_df = counts_df.groupBy(*group_by).agg(totals_struct.alias("total"))
    if group_by:
        with_totals_df = lookup(counts_df, totals_df, group_by, null_matches=True)
    else:
        with_totals_df = counts_df.withColumn("total", totals_df.scalar())
    scaled_count = col("row_count").cast("decimal(19, 0)") * col("total.keys")
    return with_totals_df.filter(
        scaled_count > expr(f"{factor}BD * total.rows")
    ).select(
        *counts_df.columns,
        (scaled_count.cast("double") / col("total.rows")).alias("times_mean"),
    )
