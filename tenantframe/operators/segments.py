"""Tenant segmentation using k-means on log-scaled request volume, peak request rate and storage."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tenantframe.operators.ordered import with_row_number
from tenantframe.session import create_small_dataframe
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize

MEASURES = ("requests", "peak_minute", "stored_rows")

_FEATURE_EXPRS = tuple(f"ln(1 + {measure})" for measure in MEASURES)
_CONVERGENCE_TOLERANCE = 0.01


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of iterations."""


@dataclass(frozen=True)
class SegmentModel:
    """Centroids in ``ln(1 + measure)`` space, numbered from 1. Each tenant is assigned to the nearest one."""

    centres: tuple[tuple[float, ...], ...]

    def number(self) -> Column:
        """Return the number of the centroid nearest to each usage profile."""
        return F.expr(f"{self._nearest()}.number")

    def distance(self) -> Column:
        """Return the squared Euclidean distance to the nearest centroid."""
        return F.expr(f"{self._nearest()}.distance")

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add each tenant's ``segment_no``."""
        return profiles.withColumn("segment_no", self.number())

    def save(self, table: Table) -> None:
        schema = ", ".join(
            ["segment_no int", *(f"log_{measure} double" for measure in MEASURES)]
        )
        table.replace(
            create_small_dataframe(
                table.spark, [(i, *c) for i, c in enumerate(self.centres, 1)], schema
            )
        )

    @classmethod
    def load(cls, table: Table) -> Self:
        return cls(tuple(row[1:] for row in sorted(table.read().collect())))

    def _nearest(self) -> str:
        candidates = []
        for cluster_id, centroid in enumerate(
            self.centres or [(0.0,) * len(_FEATURE_EXPRS)], 1
        ):
            sq_dist = " + ".join(
                f"pow({expr} - {c!r}D, 2)"
                for expr, c in zip(_FEATURE_EXPRS, centroid, strict=True)
            )
            candidates.append(f"struct({sq_dist} AS distance, {cluster_id} AS number)")
        return f"array_min(array({', '.join(candidates)}))"


def segment_tenants(
    profiles: DataFrame, k: int = 4, max_steps: int = 300
) -> tuple[DataFrame, SegmentModel]:
    """Return ``profiles`` with ``segment_no`` (ascending by mean traffic) and a model of the segment means.

    Lloyd's algorithm is initialized from equal-sized traffic quantiles, so the result is deterministic and never
    fits worse than that baseline. Each iteration is one aggregation over the distinct points, weighted by tenant
    count. It converges once at least 99% of tenants are verified to be nearest to their own cluster's mean,
    and raises ``ConvergenceError`` if that takes more than ``max_steps`` iterations.
    """
    points = materialize(profiles.groupBy(*MEASURES).agg(F.count("*").alias("tenants")))
    model = SegmentModel(_init_centroids(profiles, k))
    groups = _compute_group_means(points, model.number())
    for _ in range(max_steps):
        centroids = _extract_centroids(groups)
        reseeded = _find_farthest_points(
            points, SegmentModel(centroids), k - len(groups)
        )
        next_model = SegmentModel(centroids + reseeded)
        reassigned_tenants = when(
            next_model.number() != model.number(), col("tenants")
        ).otherwise(0)
        updated = _compute_group_means(
            points, next_model.number(), F.sum(reassigned_tenants).alias("moved")
        )
        if not reseeded and sum(
            g.moved for g in updated
        ) <= _CONVERGENCE_TOLERANCE * sum(g.tenants for g in updated):
            break
        model, groups = next_model, updated
    else:
        raise ConvergenceError(f"The segments still move after {max_steps} steps")
    sorted_groups = sorted(groups, key=lambda group: group.mean)
    renumbered_model = SegmentModel(
        tuple(model.centres[group.number - 1] for group in sorted_groups)
    )
    return renumbered_model.assign(profiles), SegmentModel(
        _extract_centroids(sorted_groups)
    )


def _extract_centroids(groups: list[Row]) -> tuple[tuple[float, ...], ...]:
    return tuple(tuple(group.mean) for group in groups)


def _compute_group_means(
    points: DataFrame, cluster_id: Column, *extra_aggs: Column
) -> list[Row]:
    mean = array(
        *(F.expr(f"sum({expr} * tenants) / sum(tenants)") for expr in _FEATURE_EXPRS)
    )
    grouped = points.groupBy(cluster_id.alias("number"))
    return sorted(
        grouped.agg(
            mean.alias("mean"), F.sum("tenants").alias("tenants"), *extra_aggs
        ).collect()
    )


def _init_centroids(profiles: DataFrame, k: int) -> tuple[tuple[float, ...], ...]:
    group_size, remainder = divmod(profiles.count(), k)
    offsets = (group_size * i + min(i, remainder) for i in range(k))
    ranked = with_row_number(profiles, ["requests", "tenant_id"]).withColumn(
        "tenants", lit(1)
    )
    cluster_id = sum((col("row_no") > offset).cast("int") for offset in offsets)
    return _extract_centroids(_compute_group_means(ranked, cluster_id))


def _find_farthest_points(
    points: DataFrame, model: SegmentModel, count: int
) -> tuple[tuple[float, ...], ...]:
    """Return up to ``count`` points farthest from their nearest centroid, used to reseed empty clusters."""
    if count == 0:
        return ()
    outliers = points.filter(model.distance() > 1e-18).orderBy(
        model.distance().desc(), *MEASURES
    )
    return tuple(map(tuple, outliers.selectExpr(*_FEATURE_EXPRS).take(count)))
