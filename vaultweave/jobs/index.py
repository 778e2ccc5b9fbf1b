"""Registry of the warehouse's batch jobs and their reference SQL, keyed by job name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from vaultweave.jobs.ingest import keys, landing, stages
from vaultweave.jobs.loads import (
    corrections,
    effectivity,
    hubs_and_links,
    maintenance,
    runs,
    satellites,
)
from vaultweave.jobs.marts import (
    business_views,
    hierarchies,
    history,
    reports,
    risk,
    same_as,
)
from vaultweave.jobs.quality import checks, profiles

# Every public function defined in these modules is a job.
_JOB_MODULES = (
    *(stages, keys, landing),
    *(hubs_and_links, satellites, effectivity, maintenance, runs, corrections),
    *(business_views, history, reports, hierarchies, same_as, risk),
    *(checks, profiles),
)


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference query for each job that has one. Queries read views named after the tables."""
    sql_files = {
        name: files(inspect.getmodule(job).__package__) / f"{name}.sql"
        for name, job in get_batch_jobs().items()
    }
    return {
        name: file.read_text(encoding="utf-8")
        for name, file in sql_files.items()
        if file.is_file()
    }
