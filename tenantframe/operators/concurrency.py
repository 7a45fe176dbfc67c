"""Detects lost updates when writes use an application-managed timestamp for locking, or no locking at all."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tenantframe.functions.clock import epoch_micros
from tenantframe.operators.graph import follow_chains
from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import (
    descending_key,
    last_non_null,
    running_max,
    with_running_aggregates,
)
from tenantframe.operators.replay import replay, slice_oversized_groups
from tenantframe.operators.writes import WRITE_ORDER, get_first_writes
from tenantframe.sources.workspace import materialize

_SAVE_COLUMNS = ("write_id", "write_at", "read_at", "read_stamp", "new_stamp")


def find_lost_updates(saves: DataFrame) -> DataFrame:
    """Return saves that overwrote another save made after they read the row. The input may contain duplicates."""
    save_log = saves.filter("row_id IS NOT NULL").select(
        "row_id", *WRITE_ORDER, "read_at", "login_id"
    )
    previous_save = last_non_null(
        struct(*WRITE_ORDER, "login_id"), include_current=False
    )
    return (
        with_running_aggregates(
            save_log.distinct(),
            ["row_id"],
            WRITE_ORDER,
            {"lost": previous_save},
            like=save_log,
        )
        .filter("lost.write_at > read_at")
        .selectExpr(
            "write_id",
            "row_id",
            "lost.write_id AS lost_write_id",
            "(lost.login_id = login_id) IS TRUE AS same_login",
        )
    )


def find_backdated_rows(rows: DataFrame) -> DataFrame:
    """Return rows whose ``updated_at`` is earlier than that of a lower-versioned row in the same shard."""
    timestamped = rows.filter("updated_at IS NOT NULL").select(
        "row_id", "shard_id", "updated_at", "row_version"
    )
    # Version ties are sorted by timestamp, so only a strictly lower version can push the running max past a row.
    order_by = ["row_version", "updated_at", "row_id"]
    with_max = with_running_aggregates(
        timestamped, ["shard_id"], order_by, {"floor_at": running_max("updated_at")}
    )
    return with_max.filter("updated_at < floor_at").drop("row_version")


def summarise_missed_timestamp_updates(saves: DataFrame) -> DataFrame:
    """Summarise how often saves leave the timestamp unchanged, per application release."""
    is_unchanged = expr("new_stamp IS NULL OR new_stamp <=> read_stamp")
    return (
        saves.groupBy(coalesce("app_release", lit("unknown")).alias("app_release"))
        .agg(
            count("*").alias("updates"),
            count_if(is_unchanged).alias("omissions"),
            count_distinct(when(is_unchanged, col("row_id"))).alias("rows_affected"),
        )
        .selectExpr(
            "app_release",
            "updates",
            "omissions",
            "omissions / updates AS omission_share",
            "rows_affected",
        )
    )


def simulate_optimistic_locking(saves: DataFrame, rows: DataFrame) -> DataFrame:
    """Replay each row's saves, accepting a save only if the timestamp it read is still current.

    Returns every save of an existing row with ``accepted``, ``stamp_after`` and ``lost_write_id``, the write
    it silently overwrote. Most rows are replayed in a single pass. Skewed rows with too many saves for one
    task use a parallel chain traversal instead, which gives the same result.
    """
    save_log = saves.filter("row_id IS NOT NULL").select("row_id", *_SAVE_COLUMNS)
    matched_saves = lookup(
        save_log.distinct(), rows.select("row_id", "updated_at"), "row_id", "inner"
    )
    slices = slice_oversized_groups(save_log, ["row_id"], WRITE_ORDER)
    if slices is None:
        return _replay_saves(matched_saves)
    skewed_saves = materialize(matched_saves.filter(slices.is_split))
    return _replay_saves(matched_saves.filter(~slices.is_split)).unionByName(
        _follow_save_chains(skewed_saves)
    )


def _replay_saves(saves: DataFrame) -> DataFrame:
    schema = "write_id bigint, row_id bigint, accepted boolean, stamp_after timestamp_ntz, lost_write_id bigint"
    return replay(
        saves,
        ["row_id"],
        WRITE_ORDER,
        [*_SAVE_COLUMNS, "updated_at"],
        _apply_timestamp_check,
        schema,
    )


def _apply_timestamp_check(row: tuple, saves: Iterator[tuple]) -> Iterator[tuple]:
    current_ts = last_write_id = last_write_at = None
    for write_id, write_at, read_at, read_ts, new_ts, initial_ts in saves:
        if last_write_id is None:
            current_ts = initial_ts
        accepted = current_ts is not None and read_ts == current_ts
        lost_write_id = None
        if accepted:
            if (
                last_write_id is not None
                and read_at is not None
                and last_write_at > read_at
            ):
                lost_write_id = last_write_id
            current_ts = current_ts if new_ts is None else new_ts
            last_write_id = write_id
            last_write_at = write_at
        yield write_id, *row, accepted, current_ts, lost_write_id


def _follow_save_chains(saves: DataFrame) -> DataFrame:
    """Find the accepted saves by linking each save to the first later save that read its resulting timestamp.

    If a save is accepted, its successor is the next accepted save. The links do not depend on which saves are
    accepted, so they can be computed up front and then traversed from the first accepted save.
    """
    writes = saves.selectExpr(
        "row_id", *WRITE_ORDER, "coalesce(new_stamp, read_stamp) AS stamp"
    )
    reads = saves.selectExpr(
        "row_id", *WRITE_ORDER, "read_stamp AS stamp", "write_id AS reader"
    )
    # Sort latest first. A save's read event sorts after its own write event because null readers come first.
    latest_first = [
        descending_key(epoch_micros("write_at")),
        descending_key("write_id"),
        "reader",
    ]
    events = union_all([writes, reads]).filter("stamp IS NOT NULL")
    links = with_running_aggregates(
        events, ["row_id", "stamp"], latest_first, {"next": last_non_null("reader")}
    )
    chain = follow_chains(
        get_first_writes(saves.filter("read_stamp = updated_at")).selectExpr(
            "write_id AS node"
        ),
        links.filter("reader IS NULL").selectExpr("write_id AS node", "next"),
    )

    flagged_saves = saves.join(
        chain.selectExpr("node AS write_id", "true AS accepted"), "write_id", "left"
    )
    is_accepted = col("accepted")
    aggregates = {
        "left_stamp": last_non_null(when(is_accepted, col("new_stamp"))),
        "before": last_non_null(
            when(is_accepted, struct(*WRITE_ORDER)), include_current=False
        ),
    }
    return with_running_aggregates(
        flagged_saves, ["row_id"], WRITE_ORDER, aggregates, like=saves
    ).selectExpr(
        "write_id",
        "row_id",
        "accepted IS TRUE AS accepted",
        "coalesce(left_stamp, updated_at) AS stamp_after",
        "if(accepted AND before.write_at > read_at, before.write_id, NULL) AS lost_write_id",
    )
