"""Operations on the catalogs of all shards, represented as regular tables. Ids are only meaningful within a shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct

from tenantframe.operators.joins import find_missing_items, lookup
from tenantframe.operators.ordered import with_row_number
from tenantframe.sources.workspace import materialize

OBJECT_KEY = ("schema_name", "object_name")
INDEX_KEY = (*OBJECT_KEY, "index_name")
SHARD_INDEX_KEY = ("shard_id", *INDEX_KEY)
COLUMN_KEY = (*OBJECT_KEY, "column_name")
INDEX_COLUMN_FIELDS = ("column_name", "key_ordinal", "is_included", "is_descending")
ABSENT = "absent"


def index_entries(indexes: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per index column on user objects, with names resolved. Unknown column ids get a null name."""
    user_objects = objects.filter("NOT is_system").selectExpr(
        "shard_id",
        "object_id",
        *OBJECT_KEY,
        "object_columns.column_id AS ids",
        "object_columns.column_name AS names"
    )
    # Force a sort-merge join: near-identical catalogs compress about 100x, so size on disk could trigger a broadcast.
    return (
        indexes.join(user_objects.hint("merge"), ["shard_id", "object_id"])
        .selectExpr("*", "inline(index_columns)")
        .withColumn(
            "column_name",
            expr("get(names, CAST(array_position(ids, column_id) AS int) - 1)"),
        )
        .drop("index_columns", "ids", "names")
    )


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Return the columns whose type, nullability or presence on a shard differs from the majority of shards."""
    definitions = objects.filter("NOT is_system").selectExpr(
        "shard_id", *OBJECT_KEY, "inline(object_columns)"
    )
    definitions = definitions.selectExpr(
        "shard_id",
        *COLUMN_KEY,
        "type_name || if(is_nullable, ' null', ' not null') AS found_form"
    )
    shards = objects.select("shard_id").distinct()
    majority = materialize(_get_majority_definitions(definitions, shards.count()))
    mismatched = lookup(definitions, majority, COLUMN_KEY, "inner").filter(
        "found_form != usual_form"
    )

    # A column is expected only if at least half of the shards have it, so missing rows never outnumber existing ones.
    expected = majority.filter(col("usual_form") != ABSENT)
    numbered = materialize(with_row_number(expected, COLUMN_KEY, "column_no"))
    present = lookup(definitions, numbered, COLUMN_KEY, "inner")
    missing_keys = find_missing_items(
        shards, present, "shard_id", "column_no", expected.count()
    )
    missing_columns = lookup(missing_keys, numbered, "column_no").withColumn(
        "found_form", lit(ABSENT)
    )
    return mismatched.union(missing_columns.select(*mismatched.columns))


def _get_majority_definitions(definitions: DataFrame, num_shards: int) -> DataFrame:
    shard_counts = definitions.groupBy(*COLUMN_KEY, "found_form").agg(
        count("*").alias("shards")
    )
    most_common = F.min(
        struct((-col("shards")).alias("rank"), col("found_form").alias("form"))
    )
    absent = struct(
        (F.sum("shards") - num_shards).alias("rank"), lit(ABSENT).alias("form")
    )
    return shard_counts.groupBy(*COLUMN_KEY).agg(
        least(most_common, absent)["form"].alias("usual_form")
    )
