"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest

type JoinKeys = str | Sequence[str] | Mapping[str, str]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, adding its non-key columns.

    ``on`` names the join keys, or maps the keys of ``df`` to those of ``lookup_df``. ``how`` is left, inner,
    semi or anti. Spark broadcasts ``lookup_df`` if its measured size is small enough; otherwise both sides are
    shuffled and adaptive query execution (AQE) splits skewed partitions across tasks. This prevents reuse of an
    existing partitioning, so use a plain join when the keys cannot be skewed.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    key_aliases = {right_key: f"_lookup_{right_key}" for right_key in on.values()}
    conditions = []
    for left_key, right_key in on.items():
        # AQE splits a skewed partition only if neither of the join's shuffles is shared with an aggregation
        # on the same key. greatest(k, k) equals k, but the planner treats it as a different key.
        left = greatest(left_key, left_key)
        right = greatest(key_aliases[right_key], key_aliases[right_key])
        conditions.append(left.eqNullSafe(right) if null_matches else left == right)
        if how in ("inner", "semi") and not null_matches:
            conditions.append(col(left_key).isNotNull())
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_missing_items(
    owners_df: DataFrame,
    items_df: DataFrame,
    owner_col: str,
    item_col: str,
    item_count: int,
) -> DataFrame:
    """Return the ``(owner_col, item_col)`` pairs missing from ``items_df``.

    Every owner is expected to have items 1 to ``item_count``. Items are aggregated into 64-bit bitmasks before the
    shuffle and only unset bits become rows, which avoids both a cross join of owners and items and a broadcast.
    """
    bitmasks_df = items_df.groupBy(
        owner_col, expr(f"({item_col} - 1) div 64").alias("word")
    ).agg(
        expr(f"bit_or(shiftleft(1L, CAST(({item_col} - 1) % 64 AS int)))").alias("bits")
    )
    expected_words_df = owners_df.selectExpr(
        owner_col, f"explode(sequence(0L, {max(item_count - 1, 0) // 64}L)) AS word"
    )
    return (
        expected_words_df.join(bitmasks_df, [owner_col, "word"], "left")
        .selectExpr(
            owner_col,
            "word",
            "coalesce(bits, 0L) AS bits",
            f"least(64, {item_count} - word * 64) AS used",
        )
        .filter("bit_count(bits) < used")
        .selectExpr("*", "explode(sequence(0, CAST(used AS int) - 1)) AS place")
        .filter("getbit(bits, place) = 0")
        .selectExpr(owner_col, f"word * 64 + place + 1 AS {item_col}")
    )
