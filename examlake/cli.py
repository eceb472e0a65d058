"""Command-line interface that exposes each query and job as a subcommand, based on its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

import examlake
from examlake.analytics import queries as analytics
from examlake.ingest import queries as ingest
from examlake.learning import queries as learning
from examlake.plans import (
    catalog,
    courses,
    dashboard,
    demo,
    editions,
    enrichment,
    flat,
    load,
    releases,
    report,
    responses,
    scripts,
)
from examlake.psychometrics import queries as psychometrics
from examlake.psychometrics.recalibration import UnstableCalibrationError
from examlake.quality import queries as quality
from examlake.schema import MissingColumnsError
from examlake.session import build_session
from examlake.sources.records import MalformedTextError
from examlake.sources.release import ReleaseError
from examlake.sources.store import ConflictError, NothingPublishedError
from examlake.sources.tables import MissingTableError
from examlake.streaming import queries as streaming

Command = Callable[..., DataFrame]


def get_public_functions(module: ModuleType) -> list[Command]:
    """Return the public functions defined in a module."""
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


COMMANDS: tuple[Command, ...] = (
    releases.validate_release,
    releases.find_ragged_records,
    releases.import_release,
    load.load_release,
    load.load_release_strict,
    load.load_release_with_responses,
    load.resume_release_load,
    load.release_to_region_proficiency,
    editions.append_release,
    editions.withdraw_edition,
    editions.compare_editions,
    catalog.copy_to_catalog,
    courses.upsert_courses,
    courses.add_placeholder_courses,
    enrichment.enrich_model,
    responses.backfill_responses,
    flat.normalize_flat,
    flat.normalize_flat_file,
    flat.flatten_model,
    flat.flatten_release,
    demo.create_demo_model,
    demo.seed_demo_model,
    report.final_report,
    dashboard.dashboard_refresh,
    scripts.run_sql_script,
    scripts.run_parameterised_sql,
    *(
        query
        for module in (analytics, quality, psychometrics, learning, ingest, streaming)
        for query in get_public_functions(module)
    ),
)

# These commands exit with status 1 if any result row matches the SQL predicate.
_FAILURE_CONDITIONS = {
    releases.validate_release: "NOT passed",
    releases.find_ragged_records: "true",
    load.load_release_strict: "NOT published",
    quality.audit_model: "violations > 0",
}

# Input errors are reported with a message and exit status 2 instead of a traceback.
_INPUT_ERRORS = (
    ReleaseError,
    MissingColumnsError,
    MissingTableError,
    NothingPublishedError,
    MalformedTextError,
    ConflictError,
    UnstableCalibrationError,
    load.NothingToResumeError,
    editions.UnknownEditionError,
)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint
) -> None:
    arg_type = (get_args(hint) or (hint,))[0]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
        return
    flag = "--" + parameter.name.replace("_", "-")
    help_text = None if parameter.default is None else f"default: {parameter.default}"
    if arg_type is bool:
        action = argparse.BooleanOptionalAction
        parser.add_argument(
            flag, action=action, default=parameter.default, help=help_text
        )
    elif arg_type is list:
        parser.add_argument(flag, type=json.loads, help="a JSON list")
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )


def build_parser(offered: Sequence[Command] = COMMANDS) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    common.add_argument(
        "--show", type=int, default=40, help="result rows to print; default: 40"
    )
    common.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )

    parser = argparse.ArgumentParser(
        prog="examlake", description=inspect.getdoc(examlake)
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in offered:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__,
            parents=[common],
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        hints = get_type_hints(command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter(subparser, parameter, hints[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Sequence[Command] = COMMANDS
) -> int:
    """Run a command, print the first rows of its result and return the exit status."""
    arguments = vars(build_parser(offered).parse_args(argv))
    command, master, show, save = map(
        arguments.pop, ("command", "master", "show", "save")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("examlake").setLevel(logging.INFO)
    try:
        result = command(build_session(master), **arguments)
    except _INPUT_ERRORS as error:
        print(f"examlake: {error.args[0]}", file=sys.stderr)
        return 2
    if save:
        result.write.parquet(save)
    if show:
        result.show(show, truncate=60)
    return int(
        command in _FAILURE_CONDITIONS
        and not result.where(_FAILURE_CONDITIONS[command]).isEmpty()
    )
