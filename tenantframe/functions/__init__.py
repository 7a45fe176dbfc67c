"""Column expressions. All run in the JVM and are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))
