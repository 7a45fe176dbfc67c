"""Build row history (SCD Type 2) from a snapshot and the log of subsequent writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tenantframe.operators.joins import lookup, union_all
from tenantframe.operators.ordered import (
    last_non_null,
    running_count,
    with_running_aggregates,
)
from tenantframe.operators.writes import WRITE_ORDER
from tenantframe.sources.workspace import materialize


def row_history(rows_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Return each snapshot row as state 0, plus one state for each of its distinct updates and deletes.

    A row's first delete is its final state. An update with null text keeps the previous text. A state is valid from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where null means unbounded.
    """
    write_order = struct(*WRITE_ORDER)
    first_deletes_df = (
        writes_df.filter("write_kind = 'delete'")
        .groupBy("row_id")
        .agg(F.min(write_order).alias("deleted"))
    )
    lifetimes_df = rows_df.select("row_id", "tenant_id").join(
        first_deletes_df, "row_id", "left"
    )
    valid_writes_df = lookup(writes_df, lifetimes_df, "row_id", "inner").filter(
        col("deleted").isNull() | (write_order <= col("deleted"))
    )
    events_df = materialize(
        union_all(
            [
                rows_df.select("row_id", "tenant_id", "content_text"),
                valid_writes_df.drop("deleted"),
            ]
        )
    )
    aggregates = {"number": running_count(), "text": last_non_null("content_text")}
    states_df = materialize(
        with_running_aggregates(
            events_df, ["row_id"], WRITE_ORDER, aggregates
        ).selectExpr(
            "row_id",
            "number - 1 AS state_no",
            "tenant_id",
            "write_id",
            "if(write_kind = 'delete', NULL, text) AS content_text",
            "write_kind <=> 'delete' AS is_deleted",
            "write_at AS valid_from",
        )
    )
    next_states_df = states_df.filter("state_no > 0").selectExpr(
        "row_id", "state_no - 1 AS state_no", "valid_from AS valid_to"
    )
    return states_df.join(next_states_df, ["row_id", "state_no"], "left")


def rows_as_of(history_df: DataFrame, timestamp: Column) -> DataFrame:
    """Return the state of each row as of ``timestamp``, excluding rows deleted by then."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    return history_df.filter(
        has_started
        & (col("valid_to").isNull() | (timestamp < col("valid_to")))
        & ~col("is_deleted")
    )
