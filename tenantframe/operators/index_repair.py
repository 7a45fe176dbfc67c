"""Plan repairs that restore shards to the desired state with as few index builds as possible."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from tenantframe.operators.catalog import INDEX_KEY, OBJECT_KEY, SHARD_INDEX_KEY
from tenantframe.operators.conformance import DEFINITION_FIELDS, DesiredState
from tenantframe.operators.replay import replay

_SHARD_OBJECT_KEY = ["shard_id", *OBJECT_KEY]


def find_renamed_indexes(desired: DesiredState, actual_df: DataFrame) -> DataFrame:
    """Find required indexes that are missing from a shard by name but fully matched by the index ``found_name``."""
    # A candidate must match every entry of the required index, so the first entry can serve as the join key.
    required_df = desired.indexes().selectExpr(
        "index_name", "needs", "needs[0] AS entry_no"
    )
    candidates_df = (
        desired.fits(actual_df)
        .selectExpr(
            "shard_id",
            *OBJECT_KEY,
            "index_name AS found_name",
            "fits",
            "explode(fits) AS entry_no",
        )
        .join(required_df, "entry_no")
        .filter("found_name != index_name AND size(array_except(needs, fits)) = 0")
    )
    existing_df = (
        actual_df.join(desired.indexes(), list(INDEX_KEY), "semi")
        .select(*SHARD_INDEX_KEY)
        .distinct()
    )
    return candidates_df.join(existing_df, list(SHARD_INDEX_KEY), "anti").select(
        *SHARD_INDEX_KEY, "found_name"
    )


def build_repair_statements(
    desired: DesiredState,
    actual_df: DataFrame,
    shards_df: DataFrame,
    objects_df: DataFrame,
) -> DataFrame:
    """Return the cheapest statement that repairs each nonconforming index, as an index change record.

    As many missing indexes as possible are restored by renaming an index whose name is not required. The rest are
    recreated from their declarations. ``blocked_by`` is 'no_object' or 'no_column' if the shard's catalog lacks the
    table or columns (listed in ``absent_columns``) that a create needs, and null if the statement can run.
    """
    required_names_df = desired.indexes().selectExpr(
        *OBJECT_KEY, "index_name AS found_name"
    )
    candidates_df = find_renamed_indexes(desired, actual_df).join(
        required_names_df, required_names_df.columns, "anti"
    )
    # Each group contains the rename candidates for one table on one shard.
    name_cols = ["index_name", "found_name"]
    schema = candidates_df.select(*SHARD_INDEX_KEY, "found_name").schema.toDDL()
    renames_df = replay(
        candidates_df,
        _SHARD_OBJECT_KEY,
        name_cols,
        name_cols,
        _find_maximum_rename_matching,
        schema,
    )

    definitions_df = desired.entries.groupBy(*INDEX_KEY).agg(
        sort_array(collect_list(struct(*DEFINITION_FIELDS))).alias("definition")
    )
    tables_df = objects_df.filter("NOT is_system").selectExpr(
        *_SHARD_OBJECT_KEY, "object_columns.column_name AS present"
    )
    return (
        desired.unmet(actual_df, shards_df)
        .select(*SHARD_INDEX_KEY)
        .distinct()
        .join(renames_df, list(SHARD_INDEX_KEY), "left")
        .join(desired.hinted(definitions_df), list(INDEX_KEY))
        .join(tables_df.hint("merge"), _SHARD_OBJECT_KEY, "left")
        .selectExpr(
            "shard_id",
            "if(found_name IS NULL, 'create', 'rename') AS change_kind",
            *OBJECT_KEY,
            "coalesce(found_name, index_name) AS index_name",
            "if(found_name IS NULL, NULL, index_name) AS new_name",
            "if(found_name IS NULL, definition, NULL) AS new_columns",
            "array_except(definition.column_name, present) AS absent_columns",
            "CASE WHEN present IS NULL THEN 'no_object' WHEN size(absent_columns) > 0 THEN 'no_column' END blocked_by",
        )
    )


def _find_maximum_rename_matching(
    key: tuple, candidates: Iterator[tuple]
) -> Iterator[tuple]:
    """Find a maximum bipartite matching of missing indexes to rename candidates using augmenting paths."""
    adjacency, matching = defaultdict(list), {}
    for missing_name, found_name in candidates:
        adjacency[missing_name].append(found_name)

    def try_augment(missing_name: str, visited: set[str]) -> bool:
        for found_name in adjacency[missing_name]:
            if found_name not in visited:
                visited.add(found_name)
                if found_name not in matching or try_augment(
                    matching[found_name], visited
                ):
                    matching[found_name] = missing_name
                    return True
        return False

    for missing_name in adjacency:
        try_augment(missing_name, set())
    return (
        (*key, missing_name, found_name)
        for found_name, missing_name in matching.items()
    )
