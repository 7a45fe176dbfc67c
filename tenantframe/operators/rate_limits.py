"""Flags the requests in a log that a per-tenant rate limit would reject."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, max_by

from tenantframe.functions import is_true
from tenantframe.functions.clock import MINUTE_MICROS, epoch_micros, floor_time
from tenantframe.functions.numbers import coalesce_zero
from tenantframe.operators.graph import follow_chains
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import (
    as_of_join,
    descending_key,
    first_per_key,
    last_non_null,
    with_row_number,
    running_count,
    with_running_aggregates,
)
from tenantframe.operators.replay import replay
from tenantframe.operators.slicing import group_rows
from tenantframe.sources.workspace import materialize

REQUEST_ORDER = ("requested_at", "request_id")

_BURST_KEYS = ["tenant_id", "burst"]
_SUB_BURST_KEYS = [*_BURST_KEYS, "stretch"]
_SLOT_KEYS = [*_BURST_KEYS, "slot"]
# One token is MINUTE_MICROS units and the refill rate is ``quota`` units per microsecond, so all math is integer.
_UNITS_PER_TOKEN = MINUTE_MICROS
_SLOT_MICROS = f"greatest({MINUTE_MICROS} div greatest(quota, 1), 1)"


def apply_fixed_window_limit(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Number each tenant's requests within one-minute tumbling windows and flag those over quota as ``limited``."""
    log_df = requests.filter("tenant_id IS NOT NULL").select(
        "tenant_id",
        *REQUEST_ORDER,
        floor_time("requested_at", MINUTE_MICROS).alias("window_start"),
    )
    numbered_df = with_row_number(
        log_df.distinct(),
        REQUEST_ORDER,
        "request_no",
        ["tenant_id", "window_start"],
        like=log_df,
    )
    return lookup(
        numbered_df, tenants.select("tenant_id", "minute_quota"), "tenant_id"
    ).select(
        "request_id",
        "tenant_id",
        "window_start",
        "request_no",
        is_true(col("request_no") > col("minute_quota")).alias("limited"),
    )


def apply_token_bucket_limit(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Flag requests as ``limited`` when their tenant's bucket holds less than one token.

    A bucket holds ``minute_quota`` tokens, starts full and refills at a constant rate over one minute. Each decision
    depends on the previous ones, but the result is exact without processing a tenant's requests in a single task:

    1. Per-minute counts identify the bursts in which tokens can run out. Bursts are independent.
    2. Each burst is split into slots no longer than the refill time of one token. A slot's effect depends only on
       its request count and its first and last timestamps.
    3. Slots are grouped into sub-bursts (``stretch``) of at most 30 seconds, each summarized by five values. Only
       these are processed sequentially: about two rows per minute, regardless of burst length or traffic volume.
    4. Each request is accepted or rejected based on its position within its slot.
    """
    quotas_df = tenants.select("tenant_id", col("minute_quota").alias("quota"))
    log_df = (
        requests.filter("tenant_id IS NOT NULL")
        .select("request_id", "tenant_id", epoch_micros("requested_at").alias("at"))
        .distinct()
        .withColumn(
            "minute", expr(f"(at - pmod(at, {MINUTE_MICROS})) div {MINUTE_MICROS}")
        )
    )
    log_df = materialize(
        lookup(
            log_df, _find_burst_minutes(log_df, quotas_df), ["tenant_id", "minute"]
        ).drop("minute")
    )
    flagged_dfs = [
        log_df.filter("quota IS NULL OR quota <= 0").withColumn(
            "limited", col("quota").isNotNull()
        ),
        _mark_limited_by_slot(log_df.filter("quota > 1")),
    ]
    if not log_df.filter("quota = 1").isEmpty():
        flagged_dfs.append(_mark_limited_single_token(log_df.filter("quota = 1")))
    return union_all(
        df.select("request_id", "tenant_id", "limited") for df in flagged_dfs
    )


def _find_burst_minutes(log_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Return the minutes that may contain or lead up to a rejection, with their ``quota`` and ``burst``.

    A bucket refills within a minute, so its deficit never exceeds the previous minute's request count. If two
    consecutive minutes together stay within the quota, the second has no rejections and ends as if it had started
    full. A burst can therefore start with a full bucket at such a minute, just as it can after an idle minute.
    """
    minute_counts_df = log_df.groupBy("tenant_id", "minute").agg(
        count("*").alias("requests")
    )
    # Window partitions are bounded: each tenant has at most one row per calendar minute.
    tenant_window = Window.partitionBy("tenant_id").orderBy("minute")
    adjacent_counts = {
        name: coalesce_zero(
            F.sum("requests").over(tenant_window.rangeBetween(offset, offset))
        )
        for name, offset in {"before": -1, "after": 1}.items()
    }
    burst_start = expr("if(before = 0 OR before + requests <= quota, minute, NULL)")
    return (
        lookup(minute_counts_df, quotas_df.dropna(), "tenant_id", "inner")
        .withColumns(adjacent_counts)
        .filter("requests + greatest(before, after) > quota")
        .select(
            "tenant_id",
            "minute",
            "quota",
            F.max(burst_start).over(tenant_window).alias("burst"),
        )
    )


def _mark_limited_by_slot(log_df: DataFrame) -> DataFrame:
    slotted_df = log_df.withColumn("slot", expr(f"at - pmod(at, {_SLOT_MICROS})"))
    shortages_df = _find_token_shortages(
        materialize(_compute_slot_balances(slotted_df))
    )
    aggregates = {
        "place": running_count(),
        "previous_at": last_non_null("at", include_current=False),
    }
    ranked_df = lookup(
        with_running_aggregates(
            slotted_df, _SLOT_KEYS, ["at", "request_id"], aggregates
        ),
        shortages_df,
        _SLOT_KEYS,
    )
    consumes_next_token = (
        "at >= next_token_at AND (place = tokens + 1 OR previous_at < next_token_at)"
    )
    return ranked_df.withColumn(
        "limited", expr(f"(place > tokens AND NOT ({consumes_next_token})) IS TRUE")
    )


def _compute_slot_balances(slotted_df: DataFrame) -> DataFrame:
    """Compute the balance (refill minus demand since the sub-burst began) ``before`` and ``after`` each slot."""
    slots_per_sub_burst = f"least({MINUTE_MICROS // 2} div {_SLOT_MICROS}, {group_rows(slotted_df.sparkSession)})"
    running_window = Window.partitionBy(*_SUB_BURST_KEYS).orderBy("slot")
    return (
        slotted_df.groupBy(*_SLOT_KEYS, "quota")
        .agg(
            count("*").alias("requests"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .withColumn(
            "stretch",
            expr(
                f"slot - pmod(slot, greatest({slots_per_sub_burst}, 1) * {_SLOT_MICROS})"
            ),
        )
        .withColumn("asked", F.sum("requests").over(running_window))
        .withColumn(
            "before",
            expr(
                f"quota * (first_at - stretch) - (asked - requests) * {_UNITS_PER_TOKEN}"
            ),
        )
        .withColumn(
            "after", expr(f"quota * (last_at - stretch) - asked * {_UNITS_PER_TOKEN}")
        )
        .withColumn("highest", F.max("before").over(running_window))
    )


def _find_token_shortages(slots_df: DataFrame) -> DataFrame:
    """Return the slots with more requests than tokens, with their available ``tokens`` and ``next_token_at``.

    A bucket of two or more tokens cannot go from rejecting to full within a sub-burst. Its level there is the balance
    plus the opening level, minus any overflow, plus one token per rejection. The rejection count is the largest
    deficit so far, rounded up to whole tokens.
    """
    summary_aggs = {
        "last_at": F.max("last_at"),
        "closing": max_by("after", "slot"),
        "highest": F.max("highest"),
        "lowest": F.min("after"),
        "deepest_fall": F.min(col("after") - col("highest")),
    }
    sub_bursts_df = slots_df.groupBy(*_SUB_BURST_KEYS, "quota").agg(
        *(agg.alias(name) for name, agg in summary_aggs.items())
    )
    schema = "tenant_id bigint, burst bigint, stretch bigint, opening bigint"
    opening_levels_df = replay(
        sub_bursts_df,
        _BURST_KEYS,
        ["stretch"],
        ["stretch", "quota", *summary_aggs],
        _iter_opening_token_levels,
        schema,
    )
    preceding_window = (
        Window.partitionBy(*_SUB_BURST_KEYS)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots_df.join(opening_levels_df, _SUB_BURST_KEYS)
        .withColumn(
            "credit", expr(f"least(opening, quota * {_UNITS_PER_TOKEN}L - highest)")
        )
        .withColumn(
            "debt",
            least(F.min(col("after") + col("credit")).over(preceding_window), lit(0)),
        )
        .withColumn(
            "level", expr(f"before + credit - debt + pmod(debt, {_UNITS_PER_TOKEN})")
        )
        .filter(f"level div {_UNITS_PER_TOKEN} < requests")
        .selectExpr(
            *_SLOT_KEYS,
            f"level div {_UNITS_PER_TOKEN} AS tokens",
            f"first_at + ({_UNITS_PER_TOKEN} - level % {_UNITS_PER_TOKEN} + quota - 1) div quota AS next_token_at",
        )
    )


def _iter_opening_token_levels(
    burst: tuple, stretches: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the bucket level at the start of each sub-burst in a burst."""
    level, updated_at = 0, None
    for (
        start,
        quota,
        last_at,
        closing_balance,
        max_balance,
        min_balance,
        max_drawdown,
    ) in stretches:
        capacity = quota * _UNITS_PER_TOKEN
        opening_level = (
            capacity
            if updated_at is None
            else min(capacity, level + quota * (start - updated_at))
        )
        yield *burst, start, opening_level
        deficit = min(0, opening_level + min_balance, capacity + max_drawdown)
        level = (
            closing_balance
            + min(opening_level, capacity - max_balance)
            - deficit
            + deficit % _UNITS_PER_TOKEN
        )
        updated_at = last_at


def _mark_limited_single_token(log_df: DataFrame) -> DataFrame:
    """Flag limited requests for single-token buckets, which can overflow mid-slot but follow a simpler rule.

    After an accepted request, the next one accepted is the first to arrive at least a minute later.
    """
    nodes_df = log_df.selectExpr(*_BURST_KEYS, "at", "request_id AS node")
    desc_order = [descending_key("at"), descending_key("node")]
    refills_df = nodes_df.withColumn("at", col("at") + MINUTE_MICROS)
    edges_df = as_of_join(
        refills_df,
        nodes_df.withColumn("next", col("node")),
        _BURST_KEYS,
        desc_order,
        desc_order,
        "next",
    )
    accepted_df = follow_chains(
        first_per_key(nodes_df, _BURST_KEYS, ["at", "node"]), edges_df
    )
    joined_df = log_df.join(accepted_df, col("request_id") == col("node"), "left")
    return joined_df.withColumn("limited", col("node").isNull())
