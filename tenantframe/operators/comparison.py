"""Row-by-row comparison of two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when


def compare_tables(
    champion: DataFrame, challenger: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with each side's non-key columns as a struct and a ``verdict``.

    The verdict is 'missing' if the row is only in the champion, 'extra' if it is only in the challenger, and
    otherwise 'same' or 'changed'. Both keys and values are compared null-safely. Keys must be unique on each side.
    """
    value_columns = [name for name in champion.columns if name not in keys]
    sides = [
        df.select(struct(*keys).alias("key"), struct(*value_columns).alias(name))
        for name, df in {"champion": champion, "challenger": challenger}.items()
    ]
    verdict = (
        when(col("challenger").isNull(), "missing")
        .when(col("champion").isNull(), "extra")
        .when(col("champion") == col("challenger"), "same")
        .otherwise("changed")
    )
    return (
        sides[0]
        .join(sides[1], "key", "full")
        .select("key.*", "champion", "challenger", verdict.alias("verdict"))
    )


def find_stale_rows(
    restored: DataFrame, observed: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the rows that are missing from a restored table, or older than the latest version in ``observed``."""
    latest_versions = observed.groupBy(*keys).agg(
        F.max(version_column).alias("live_version")
    )
    return (
        latest_versions.join(
            restored.select(*keys, col(version_column).alias("restored_version")),
            list(keys),
            "left",
        )
        .filter("restored_version IS NULL OR restored_version < live_version")
        .withColumn(
            "finding", expr("if(restored_version IS NULL, 'missing', 'behind')")
        )
    )
