"""Command-line interface for running jobs."""

import argparse
import inspect
import json
import types
import typing
from collections.abc import Mapping, Sequence

from tenantframe.plans import Job, get_all_jobs
from tenantframe.session import build_session
from tenantframe.sources.files import Location
from tenantframe.sources.workspace import release_scratch

_OUT_DIR_HELP = "where to keep the job's tables; default: under spark.checkpoint.dir, or nowhere if that is unset"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv`` and show or write its report. ``jobs`` defaults to the fleet jobs."""
    jobs = jobs or get_all_jobs()
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name, master, report_path, num_rows = (
        options.pop(name) for name in ("job", "master", "report", "show")
    )
    spark = build_session(master)
    if report_path and Location(spark, report_path).exists():
        parser.error(f"{report_path} already exists")
    try:
        report_df = jobs[job_name](spark, **options)
        if report_path:
            report_df.write.parquet(report_path)
        else:
            report_df.show(num_rows, truncate=60)
    finally:
        release_scratch(spark)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument("data_dir", help="the folder of the input tables")
    parent_parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or Spark's defaults name one",
    )
    parent_parser.add_argument(
        "--report",
        help="write the whole report to this new Parquet folder instead of showing it",
    )
    parent_parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the report to show"
    )

    parser = argparse.ArgumentParser(
        prog="tenantframe", description="Spark jobs for governed multi-tenant tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[parent_parser], help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            default_help = "required" if required else "default: %(default)s"
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=required,
                help=_OUT_DIR_HELP if parameter.name == "out_dir" else default_help,
                **_get_argument_options(parameter.annotation),
            )
    return parser


def _get_argument_options(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return {"type": lambda text: None if text == "None" else type_args[0](text)}
    if origin is Sequence:
        return {"nargs": "*", "type": type_args[0]}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is typing.Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": annotation}
