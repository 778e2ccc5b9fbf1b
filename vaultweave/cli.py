"""Command-line interface: load a vault defined by a model file, read from it, or run a warehouse job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from vaultweave import Outcome, Sources, Vault, VaultError, build_session, read_model
from vaultweave.functions import hex_hashes
from vaultweave.functions.times import utc_now
from vaultweave.jobs.index import get_batch_jobs
from vaultweave.sources.deliveries import iter_daily_deliveries

# Non-zero exit codes: one for an error or failed load, one for a load rejected by a delete guard.
EXIT_FAILED = 1
EXIT_REFUSED = 3

_PARSERS = {
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: [datetime.fromisoformat(value) for value in text.split(",")],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except VaultError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_FAILED


def _load(options: argparse.Namespace) -> int:
    model = read_model(options.model)
    if options.no_high_water_mark:
        model = model.with_settings(high_water_mark=False)
    vault = Vault(build_session(), model, options.vault)
    tables = model.table_names(options.only)
    sources = Sources(vault.spark, options.sources, dict(options.system))
    source_dfs = {name: sources.read(name) for name in model.sources_of(tables)}
    runs = (
        iter_daily_deliveries(source_dfs, options.by_day, options.run_at)
        if options.by_day
        else [(options.run_time, source_dfs)]
    )
    seen_outcomes: set[Outcome] = set()

    def report_outcomes(run_time: datetime, outcomes: Mapping[str, Outcome]) -> None:
        seen_outcomes.update(outcomes.values())
        for name, outcome in outcomes.items():
            print(f"{run_time.isoformat()}  {name}: {outcome}")

    vault.load_series(
        runs,
        only=tables,
        full_refresh=tables if options.full_refresh else (),
        report=report_outcomes,
    )
    return EXIT_REFUSED if Outcome.REFUSED in seen_outcomes else 0


def _read(options: argparse.Namespace) -> int:
    model = read_model(options.model)
    _save_or_show(
        Vault(build_session(), model, options.vault).read(options.name, options.as_of),
        options,
    )
    return 0


def _job(options: argparse.Namespace) -> int:
    job = get_batch_jobs()[options.name]
    raw_args = dict(options.set) | (
        {"out_dir": options.out_dir} if options.out_dir else {}
    )
    job_kwargs = {
        name: _parse_job_argument(job, name, text) for name, text in raw_args.items()
    }
    _save_or_show(job(build_session(), options.data_dir, **job_kwargs), options)
    return 0


def _parse_job_argument(job: Callable[..., DataFrame], name: str, text: str) -> object:
    """Parse ``text`` for the job parameter ``name``, inferring the type from the parameter's default value."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    if name not in defaults:
        raise VaultError(
            f"{job.__name__} takes no {name}; it takes {', '.join(defaults) or 'only the data folder'}"
        )
    try:
        return _PARSERS.get(type(defaults[name]), str)(text)
    except ValueError as error:
        raise VaultError(f"{name}: {error}") from None


def _jobs(_options: argparse.Namespace) -> int:
    for name, job in get_batch_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        hex_hashes(df).show(options.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    vault_parser = argparse.ArgumentParser(add_help=False)
    vault_parser.add_argument(
        "--model", required=True, help="the model file: TOML, JSON or YAML"
    )
    vault_parser.add_argument("--vault", required=True, help="the vault's folder")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )

    parser = argparse.ArgumentParser(prog="vaultweave", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load",
        parents=[vault_parser],
        help="stage the sources and load the vault's tables",
    )
    load.add_argument(
        "--sources",
        metavar="FOLDER",
        help="where the source tables lie; default: Spark's catalog",
    )
    load.add_argument(
        "--system",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="a source system's folder",
    )
    load.add_argument(
        "--only", nargs="+", metavar="TABLE", help="the tables to load; default: all"
    )
    load.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the tables, replacing their history",
    )
    load.add_argument(
        "--no-high-water-mark",
        action="store_true",
        help="catch up on late rows in this run",
    )
    run_time_group = load.add_mutually_exclusive_group()
    run_time_group.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )
    run_time_group.add_argument(
        "--by-day", metavar="COLUMN", help="one run for each day of this source column"
    )
    load.add_argument(
        "--run-at",
        type=time.fromisoformat,
        default=time(6),
        help="the time of day of those runs",
    )
    load.set_defaults(command=_load)

    read = commands.add_parser(
        "read",
        parents=[vault_parser, output_parser],
        help="read a table or business view",
    )
    read.add_argument("name")
    read.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ignore rows that are later than this",
    )
    read.set_defaults(command=_read)

    job = commands.add_parser(
        "job", parents=[output_parser], help="run one of the warehouse's jobs"
    )
    job.add_argument("name", choices=get_batch_jobs(), metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--out-dir",
        metavar="FOLDER",
        help="where the job keeps the tables that it writes",
    )
    job.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter of the job",
    )
    job.set_defaults(command=_job)

    commands.add_parser("jobs", help="list the warehouse's jobs").set_defaults(
        command=_jobs
    )
    return parser
