"""Run the batch jobs from a shell or a scheduler. Every job is safe to rerun."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from formhouse.operators.discovery import LoadWindows, filter_eligible_sheets
from formhouse.plans.backfill import backfill
from formhouse.plans.erasure import erase_respondents
from formhouse.plans.ingest import ingest, ingest_csv_folder
from formhouse.plans.json_load import ingest_json_records
from formhouse.plans.refresh import rebuild, refresh
from formhouse.plans.warehouse import describe_warehouse, reopen_warehouse
from formhouse.queries.catalogue import QUERIES
from formhouse.queries.warehouse import SAMPLE_TABLE
from formhouse.rules import EVENT_SERIES, STUDENT_DOMAIN, Rules
from formhouse.session import build_session
from formhouse.sinks.catalog import Warehouse
from formhouse.sinks.lake import Lake
from formhouse.sources.json_lines import read_json_lines
from formhouse.sources.tables import Inputs, open_inputs
from formhouse.streaming.layers import ReloadStream, ResponseStream
from formhouse.streaming.monitors import BurstStream, DailyRatingStream
from formhouse.streaming.warehouse import EventDimensionStream, FactStream


def run_ingest(inputs: Inputs, rules: Rules, lake: Lake, window: datetime) -> None:
    """Load the sheets that changed in one week into the raw and cleansed layers."""
    ingest(inputs["form_files"], inputs["sheet_rows"], window, rules, lake)


def run_rebuild(inputs: Inputs, rules: Rules, lake: Lake, warehouse: Warehouse) -> None:
    """Rebuild the star schema from the cleansed layer."""
    rebuild(inputs["cabinet"], rules, lake, warehouse)
    describe_warehouse(warehouse).orderBy("object_name").show(truncate=False)


def run_refresh(
    inputs: Inputs, rules: Rules, lake: Lake, warehouse: Warehouse, window: datetime
) -> None:
    """Load one week, then rebuild the star schema."""
    tables = inputs["form_files"], inputs["sheet_rows"], inputs["cabinet"]
    refresh(*tables, window, rules, lake, warehouse)


def run_backfill(
    inputs: Inputs,
    rules: Rules,
    lake: Lake,
    windows: LoadWindows,
    windows_per_commit: int | None,
) -> None:
    """Load a range of weeks, resuming where an earlier attempt stopped."""
    backfill(
        inputs["form_files"],
        inputs["sheet_rows"],
        windows,
        rules,
        lake,
        windows_per_commit,
    )


def run_load_csv(
    inputs: Inputs, rules: Rules, lake: Lake, folder: str, load_time: datetime
) -> None:
    """Load a folder of CSV exports, each named after the id of a listed response sheet."""
    titles = filter_eligible_sheets(inputs["form_files"]).selectExpr(
        "id AS sheet_id", "name AS title"
    )
    ingest_csv_folder(folder, titles, load_time, rules, lake)


def run_load_json(inputs: Inputs, rules: Rules, lake: Lake, folder: str) -> None:
    """Load a folder of JSON Lines files into per-event typed tables and both lake layers."""
    ingest_json_records(read_json_lines(inputs.spark, folder), rules, lake)


def run_erase(inputs: Inputs, rules: Rules, lake: Lake, warehouse: Warehouse) -> None:
    """Delete the responses of every respondent in the erasure requests table."""
    erase_respondents(inputs["erasure_requests"], rules, lake, warehouse)


def run_sql(warehouse: Warehouse, statement: str) -> None:
    """Run a SQL statement against an existing warehouse and show the result."""
    spark = warehouse.spark.newSession()
    reopen_warehouse(spark, warehouse.name, warehouse.location)
    spark.catalog.setCurrentDatabase(warehouse.name)
    spark.sql(statement).show(truncate=False)


def run_stream(inputs: Inputs, rules: Rules, lake: Lake, job: str, folder: str) -> None:
    """Update a streaming table from the new Parquet files in a folder."""
    stream_args = lake.spark, f"{lake.root}/streams/{job}"
    match job:
        case "responses":
            stream = ResponseStream(*stream_args, rules)
        case "reloads":
            stream = ReloadStream(*stream_args)
        case "events":
            stream = EventDimensionStream(
                *stream_args, inputs["cabinet"], rules.event_series
            )
        case "facts":
            stream = FactStream(*stream_args, rules.event_series)
        case "ratings":
            stream = DailyRatingStream(*stream_args)
        case _:
            stream = BurstStream(*stream_args)
    stream.drain(folder)
    if isinstance(stream, ResponseStream):
        stream.deliver(lake)


def run_check(inputs: Inputs, warehouse: Warehouse) -> None:
    """Verify warehouse read and write access by overwriting a scratch table with ten rows."""
    warehouse.copy_sample(inputs["cabinet"], SAMPLE_TABLE)
    warehouse.scan_table(SAMPLE_TABLE).show()


def run_query(inputs: Inputs, name: str, output: str | None) -> None:
    """Run a predefined query, audit, report or model on the input tables."""
    result = QUERIES[name](inputs.spark, inputs.folder)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def run_list() -> None:
    """List the predefined queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


COMMANDS = {
    "ingest": run_ingest,
    "rebuild": run_rebuild,
    "refresh": run_refresh,
    "backfill": run_backfill,
    "load-csv": run_load_csv,
    "load-json": run_load_json,
    "stream": run_stream,
    "erase": run_erase,
    "sql": run_sql,
    "check": run_check,
    "query": run_query,
    "list": run_list,
}

_TIMESTAMP_ARG_SPEC = {
    "type": datetime.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DDTHH:MM",
}

# Maps each command parameter name to its argparse argument definitions.
_OPTIONS = {
    "inputs": {"--inputs": {"required": True, "help": "folder of the input tables"}},
    "rules": {
        "--student-domain": {
            "default": STUDENT_DOMAIN,
            "help": "part of home students' emails",
        },
        "--series": {
            "nargs": "*",
            "default": EVENT_SERIES,
            "help": "series that are one event",
        },
    },
    "lake": {
        "--lake": {"required": True, "help": "folder of the raw and cleansed layers"}
    },
    "warehouse": {
        "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
        "--database": {
            "default": "formhouse",
            "help": "the warehouse's name in the catalog",
        },
    },
    "window": {"--window": _TIMESTAMP_ARG_SPEC | {"help": "start of the week"}},
    "windows": {
        "--first": _TIMESTAMP_ARG_SPEC | {"help": "start of the first week"},
        "--last": _TIMESTAMP_ARG_SPEC | {"help": "start of the last week"},
    },
    "windows_per_commit": {
        "--windows-per-commit": {"type": int, "help": "weeks to load at once"}
    },
    "job": {
        "job": {
            "choices": ("responses", "reloads", "events", "facts", "ratings", "bursts")
        }
    },
    "folder": {"--folder": {"required": True, "help": "folder of the files to load"}},
    "load_time": {
        "--load-time": _TIMESTAMP_ARG_SPEC | {"help": "time to stamp the rows with"}
    },
    "name": {
        "name": {"choices": sorted(QUERIES), "metavar": "NAME", "help": "see 'list'"}
    },
    "statement": {"statement": {"help": "a query that names the tables or the view"}},
    "output": {
        "--output": {
            "help": "new folder for the result; without it, show the first rows"
        }
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("formhouse").setLevel(logging.INFO)
    command = COMMANDS[args.command]
    parameters = inspect.signature(command).parameters
    spark = build_session() if parameters else None
    command(*[_resolve_argument(spark, args, name) for name in parameters])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("formhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters:
            for flag, arg_spec in _OPTIONS[parameter].items():
                subparser.add_argument(flag, **arg_spec)
    return parser


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    match name:
        case "inputs":
            return open_inputs(spark, args.inputs)
        case "rules":
            return open_inputs(spark, args.inputs).rules(
                student_domain=args.student_domain, event_series=tuple(args.series)
            )
        case "lake":
            return Lake(spark, args.lake)
        case "warehouse":
            return Warehouse(spark, args.database, args.warehouse)
        case "windows":
            return LoadWindows(args.first, args.last)
    return getattr(args, name)
