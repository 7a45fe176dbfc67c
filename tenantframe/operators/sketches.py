"""Approximate aggregations over the request log using fixed-size, mergeable sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tenantframe.operators.joins import lookup
from tenantframe.session import get_shuffle_partitions

# 2^13 HyperLogLog registers give a standard error of about 1.2%, and small sets are counted almost exactly.
_DISTINCT_PRECISION = 13
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def estimate_distinct_per_period(
    df: DataFrame, key: str, period: str, columns: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts for each key and period, plus an overall count per key as period 'all'.

    ``columns`` maps output names to input columns. The overall count merges the per-period sketches, so the
    input is scanned only once.
    """
    sketches = df.groupBy(key, period).agg(
        *(
            hll_sketch_agg(column, _DISTINCT_PRECISION).alias(name)
            for name, column in columns.items()
        )
    )
    return (
        sketches.withColumn(
            period, explode(array(col(period).cast("string"), lit("all")))
        )
        .groupBy(key, period)
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns)
        )
    )


def estimate_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact ``row_count`` and approximate percentiles (observed values, not interpolated)."""
    estimates = percentile_approx(
        column, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    stats = df.groupBy(*keys).agg(
        count(column).alias("row_count"), estimates.alias("estimates")
    )
    return stats.select(
        *keys,
        "row_count",
        *(get("estimates", i).alias(name) for i, name in enumerate(quantiles)),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the frequent values of each integer column, with an ``estimate`` of their row count.

    Values in more than ``min_share`` of a column's non-null rows are always reported; values in less than half
    that share never are. Each task builds one frequent-items sketch per column. Sketches are merged in buckets
    so that no single task receives them all, and their combined error is less than ``min_share / 8``.
    """
    max_tracked = math.ceil(32 / min_share)
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession))
    bucket_top_k = (
        df.select(*columns)
        .unpivot([], list(columns), "key_name", "key_value")
        .filter("key_value IS NOT NULL")
        .withColumn("lane", spark_partition_id() % num_buckets)
        .groupBy("key_name", "lane")
        .agg(expr(f"approx_top_k(key_value, {max_tracked}, {max_tracked}) AS items"))
    )
    estimates = (
        bucket_top_k.selectExpr("key_name", "inline(items) AS (key_value, part)")
        .groupBy("key_name", "key_value")
        .agg(F.sum("part").alias("estimate"))
    )
    totals = df.agg(*(count(name).alias(name) for name in columns)).unpivot(
        [], list(columns), "key_name", "n"
    )
    # Broadcast the totals (one row per column). The threshold is midway between min_share / 2 and min_share.
    return (
        lookup(estimates, broadcast(totals), "key_name")
        .filter(f"estimate > {0.75 * min_share} * n")
        .drop("n")
    )
