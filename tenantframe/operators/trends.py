"""Closed-form model fits for usage data, computed as aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    unix_date,
)

from tenantframe.operators.usage import request_day


def fit_power_laws(usage: DataFrame, min_tail_size: int = 10) -> DataFrame:
    """Fit a power law to usage counts at or above ``x_min``, for each measure and each ``x_min`` in 1, 2, 4, ...

    ``alpha`` is the discrete maximum-likelihood approximation and ``misfit`` is the Kolmogorov-Smirnov distance,
    following Clauset, Shalizi and Newman (2009). The tail starts at the ``x_min`` that minimizes ``misfit``.
    """
    # Counts that sum to n have fewer than sqrt(2n) distinct values, which bounds the window partitions below.
    histogram = usage.groupBy("measure_name", col("usage_count").alias("x")).agg(
        count("*").alias("tenants")
    )
    tails = histogram.selectExpr(
        "*",
        "explode(transform(sequence(0, length(bin(x)) - 1), power -> shiftleft(1L, power))) AS x_min",
    )
    tail_window = Window.partitionBy("measure_name", "x_min")
    window_sums = {
        "tail_tenants": F.sum("tenants").over(tail_window),
        "log_total": F.sum(expr("tenants * ln(x / (x_min - 0.5D))")).over(tail_window),
        "at_least": F.sum("tenants").over(tail_window.orderBy(desc("x"))),
    }
    ccdf_deviation = (
        "abs(at_least / tail_tenants - pow((x - 0.5D) / (x_min - 0.5D), 1 - alpha))"
    )
    return (
        tails.withColumns(window_sums)
        .filter(col("tail_tenants") >= min_tail_size)
        .withColumn("alpha", expr("1 + tail_tenants / log_total"))
        .groupBy("measure_name", "x_min", "tail_tenants", "alpha")
        .agg(F.max(expr(ccdf_deviation)).alias("misfit"))
    )


def forecast_load(requests: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Fit a least-squares trend to each shard's daily requests and extrapolate ``days_ahead`` past the log's end.

    Days without requests count as zero. They add nothing to the two regression sums, so no date spine is needed.
    """
    day = unix_date(request_day("day")).cast("bigint")
    min_day, max_day = requests.agg(
        coalesce(F.min(day), lit(0)), coalesce(F.max(day), lit(0))
    ).first()
    num_days = max_day - min_day + 1
    # Doubling the offset from the midpoint of the date range makes it an integer, which keeps the sum exact.
    deduped = requests.select(
        "request_id", "shard_id", (2 * day - (min_day + max_day)).alias("offset")
    ).distinct()
    mean = count("*") / num_days
    slope = (
        F.sum("offset") * 6.0 / (num_days**3 - num_days) if num_days > 1 else lit(0.0)
    )
    forecast = greatest(mean + slope * ((num_days - 1) / 2 + days_ahead), lit(0.0))
    metrics = {
        "mean_requests": mean,
        "daily_growth": slope,
        "forecast_requests": forecast,
    }
    return deduped.groupBy("shard_id").agg(
        *(F.round(value, 6).alias(name) for name, value in metrics.items())
    )
