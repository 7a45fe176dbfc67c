"""Command-line entry point for corpus jobs."""

from tenantframe.cli import main
from tenantframe.llm import jobs
from tenantframe.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
