"""Test helpers for building small exports and comparing DataFrames with SQL results."""

import inspect
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tenantframe.plans import Job, load_equivalent_sql
from tenantframe.sources.schemas import TABLE_NAMES, schema_of
from tenantframe.sources.table import Table
from tenantframe.sources.workspace import materialize

START_TIME = datetime(2024, 3, 10)
_DEFAULT_VALUES = {
    "bigint": 1,
    "int": 1,
    "string": "x",
    "boolean": False,
    "timestamp_ntz": START_TIME,
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


class Export:
    """Run each job once against an export and cache the result for all tests. Jobs started early run concurrently."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_root: Path, written: list[str]
    ):
        self.written = written
        self.spark = spark
        self.data_dir = data_dir
        self.out_root = out_root
        self._pool = ThreadPoolExecutor(max_workers=6)
        self._runs: dict[Job, Future] = {}

    def start(self, job: Job) -> Future:
        if job not in self._runs:
            self._runs[job] = self._pool.submit(self._run, job)
        return self._runs[job]

    def report(self, job: Job) -> DataFrame:
        return self.start(job).result()[0]

    def plan(self, job: Job) -> str:
        return self.start(job).result()[1]

    def table(self, job: Job, name: str) -> Table:
        """Return the named output table of a job, running the job first if needed."""
        self.report(job)
        return Table(self.spark, str(self.out_root / job.__name__ / name))

    def sql(self, sql: str) -> list[tuple]:
        return sort_rows(fetch_sql_rows(self.data_dir, sql))

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job: Job) -> tuple[DataFrame, str]:
        accepts_out_dir = "out_dir" in inspect.signature(job).parameters
        options = (
            {"out_dir": str(self.out_root / job.__name__)} if accepts_out_dir else {}
        )
        report_df = job(self.spark, self.data_dir, **options)
        return (
            materialize(report_df),
            report_df._jdf.queryExecution().sparkPlan().toString(),
        )


@contextmanager
def stopped_before_commit(table_name: str, version: int) -> Iterator[None]:
    """Simulate a cluster failure just before the given table version is committed, and expect the block to raise."""
    original_commit = Table.commit

    def failing_commit(table: Table, draft, *args, **kwargs):
        if table.path.endswith(f"/{table_name}") and draft.version + 1 == version:
            raise InterruptedError("stopped on purpose")
        return original_commit(table, draft, *args, **kwargs)

    with mock.patch.object(Table, "commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the block, on any thread."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_getter = dataframe_cls.write.fget

    def recording_writer(df: DataFrame):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_getter(df)

    with mock.patch.object(dataframe_cls, "write", property(recording_writer)):
        yield plans


def read_in_storage_order(table: Table, *columns: str) -> list[tuple]:
    """Read the given columns of a table, ordered by file path and then by row position within each file."""
    files = sorted(path.removeprefix("file://") for path in table.read().inputFiles())
    return [
        tuple(row.values())
        for path in files
        for row in pq.ParquetFile(path).read(list(columns)).to_pylist()
    ]


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def add_file(export_dir: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Add a Parquet file to a table. Omitted non-nullable columns get defaults; the id defaults to the row number."""
    schema = schema_of(name)
    defaults = {
        f.name: _DEFAULT_VALUES.get(f.dataType.simpleString(), [])
        for f in schema
        if not f.nullable
    }
    records = [
        {**defaults, schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    table_dir = export_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Streams ignore underscore-prefixed files, so write then rename to avoid exposing a partial file.
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), table_dir / f"_{name}"
    )
    (table_dir / f"_{name}").rename(table_dir / name)


def write_export(export_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write an export with the given rows, leaving all other tables empty."""
    for name in TABLE_NAMES:
        add_file(export_dir, name, tables.get(name, []))
    return str(export_dir)


def open_export(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with open_export(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_equals_sql(
    df: DataFrame, data_dir: str, sql: str, all_columns: bool = True
) -> None:
    with open_export(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        columns = result.columns
        expected = sort_rows(result.fetchall())
    df = df if all_columns else df.select(*columns)
    assert df.dtypes == list(zip(columns, types, strict=True))
    actual = collect_sorted(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_equivalent_sql(
    job: Job, report_df: DataFrame, data_dir: str
) -> None:
    if full_sql := load_equivalent_sql(job):
        assert_equals_sql(report_df, data_dir, full_sql)
    elif fixed_columns_sql := load_equivalent_sql(job, "_fixed_columns"):
        assert_equals_sql(report_df, data_dir, fixed_columns_sql, all_columns=False)
    else:
        pytest.fail(f"{job.__name__} has no SQL beside it")


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
