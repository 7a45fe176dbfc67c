"""Tables optimized for frequent small writes, such as keyed aggregates."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tenantframe.sources.files import delete_owned_folder
from tenantframe.sources.layout import DEFAULT_LAYOUT, Layout
from tenantframe.sources.snapshot import BatchId, Snapshot
from tenantframe.sources.table import Table

COMPACTION_FAN_IN = 8


class UpsertTable(NamedTuple):
    """A merge-on-read table: each upsert appends a layer, and readers aggregate the layers by key.

    ``merges`` maps each value column to a commutative and associative aggregate, such as sum or max.
    The cost of a micro-batch therefore scales with the rows it changes rather than with the table size.
    """

    table: Table
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]
    fan_in: int = COMPACTION_FAN_IN

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Merge ``df`` into the table, unless ``batch`` was already applied."""
        append_layer(self.table, df, batch, self.fan_in, combine=self._merged)

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        current = self.table.snapshot()
        layers_df = self.table.read(current)
        return self._merged(layers_df) if len(current.segments) > 1 else layers_df

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merges.items())
        )


def append_layer(
    table: Table,
    df: DataFrame,
    batch: BatchId | None = None,
    fan_in: int = COMPACTION_FAN_IN,
    layout: Layout = DEFAULT_LAYOUT,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append ``df`` to ``table`` as a new layer, unless ``batch`` was already applied.

    Every ``fan_in`` layers of the same tier are compacted into one, so the layer count grows logarithmically.
    Superseded layers written by this run are deleted at the next compaction, so in-flight reads have time to finish.
    """
    current = table.snapshot()
    if current.has_applied(batch):
        return
    layers = list(dict.fromkeys(segment.folder for segment in current.segments))
    num_retained = len(layers)
    tier_counter = current.version + 1
    while tier_counter % fan_in == 0:
        num_retained = max(num_retained - (fan_in - 1), 0)
        tier_counter = tier_counter // fan_in

    def select_layers(folders: Sequence[str]) -> Snapshot:
        return current.changed(
            segments=tuple(
                segment for segment in current.segments if segment.folder in folders
            )
        )

    base = select_layers(layers[:num_retained])
    if layers_to_compact := layers[num_retained:]:
        df = df.unionByName(table.read(select_layers(layers_to_compact)))
        base = base.with_properties(folded=layers_to_compact)
    table.commit(table.draft(combine(df), base, layout, append=True), batch)
    for folder in current.properties.get("folded", ()) if layers_to_compact else ():
        delete_owned_folder(table.spark, folder)
