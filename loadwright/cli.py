"""Load the models of a project file into its target schema, or run a job of the spring cadastre."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loadwright.cadastre.index import all_jobs
from loadwright.errors import LoadError
from loadwright.operators.key_space import get_high_water_marks
from loadwright.plans.intake import LoadResult
from loadwright.plans.quarantine import read_quarantine
from loadwright.plans.registry import refused_entries, reset_schema
from loadwright.plans.transfer import transfer
from loadwright.project import Project
from loadwright.session import build_session


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except LoadError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _transfer(options: argparse.Namespace) -> None:
    """Load every model of a project, parents first."""
    project = _load_project(options)
    target = project.target().snapshot() if options.dry_run else project.target()
    results = transfer(
        target,
        project.models(),
        project.config(),
        options.enable_transfer,
        run_id=options.run_id,
    )
    _print_results(results)


def _reset(options: argparse.Namespace) -> None:
    """Empty a project's target and seed its registries."""
    project = _load_project(options)
    target = project.target()
    _print_results(reset_schema(target, project.config()))
    refused_entries(target).show(truncate=False)


def _status(options: argparse.Namespace) -> None:
    """Show the rows and highest key of each table, and the counter's next key."""
    target = _load_project(options).target()
    keys = {t.name: target.read_keys(t.name) for t in target.definition.tables if t.key}
    get_high_water_marks(keys).orderBy("table_name").drop("next_key").show(
        len(keys) + 1, False
    )
    print(f"next key: {target.keys.next_key}")


def _export(options: argparse.Namespace) -> None:
    """Show or write a table of a project's target, or its quarantine."""
    target = _load_project(options).target()
    rows = (
        read_quarantine(target, options.table)
        if options.refused
        else target.read(options.table)
    )
    _write_or_show(rows, options.output)


def _cadastre(options: argparse.Namespace) -> None:
    """Run a job of the spring cadastre on a folder of Parquet tables."""
    job = all_jobs()[options.job]
    _write_or_show(job(build_session(options.master), options.data_dir), options.output)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs of the spring cadastre."""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _load_project(options: argparse.Namespace) -> Project:
    return Project.load(build_session(options.master), options.project)


def _print_results(results: Mapping[str, LoadResult]) -> None:
    for table, result in results.items():
        print(f"{table}: {result}")


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadwright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    load = command(_transfer, "project")
    load.add_argument(
        "--enable-transfer", action="store_true", help="reset the target first"
    )
    load.add_argument(
        "--run-id", help="publish table by table, and resume under the same id"
    )
    load.add_argument(
        "--dry-run", action="store_true", help="count, but publish nothing"
    )
    command(_reset, "project")
    command(_status, "project")
    export = command(_export, "project", "table")
    export.add_argument("--refused", action="store_true", help="the table's quarantine")
    command(_jobs)
    cadastre = command(_cadastre)
    cadastre.add_argument("job", choices=all_jobs(), metavar="job")
    cadastre.add_argument("data_dir")
    for writer in (export, cadastre):
        writer.add_argument("--output", help="a new folder for all rows as Parquet")
    return parser
