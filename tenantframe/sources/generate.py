"""Synthetic data generators for seeding and load testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# The maximum signed 16-bit integer: the number of session slots on a server, and the default number of tenants.
SLOT_COUNT = 32767
_ROWS_PER_TASK = 10_000_000


def generate_number_series(
    spark: SparkSession, count: int, start: int = 1, name: str = "row_no"
) -> DataFrame:
    """Generate ``count`` consecutive integers, beginning at ``start``."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(start, start + count, numPartitions=num_partitions).toDF(name)


def generate_tenant_table(
    spark: SparkSession, num_rows: int, num_tenants: int = SLOT_COUNT, seed: int = 0
) -> DataFrame:
    """Generate rows numbered from 1, each with a ``tenant_id`` less than ``num_tenants``.

    The tenant ID is a hash of the seed and row number, so it is deterministic across retries and partitionings.
    """
    tenant_id = pmod(xxhash64(lit(seed).cast("bigint"), "row_no"), lit(num_tenants))
    return generate_number_series(spark, num_rows).withColumn(
        "tenant_id", tenant_id.cast("int")
    )
