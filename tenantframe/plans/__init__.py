"""Jobs that compose operators to process a fleet export, organized into one package per domain.

A job is a public function in a ``jobs`` module. It takes a Spark session and the export directory and returns
its report as a DataFrame. Jobs that write tables also take ``out_dir``; rerunning one with the same
``out_dir`` resumes or overwrites the previous run.

If a job's report can be expressed in plain SQL, an equivalent DuckDB query is stored next to it as
``<job>.sql``, or as ``<job>_fixed_columns.sql`` if only some columns are deterministic. The tests compare each
job's output with its SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    packages = (
        package.name for package in pkgutil.iter_modules(__path__) if package.ispkg
    )
    modules = (
        importlib.import_module(f"{__name__}.{package}.jobs") for package in packages
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(job: Job, suffix: str = "") -> str | None:
    """Read the SQL file stored next to a job, or return ``None`` if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}{suffix}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
