"""Service-level-objective analytics on Apache Spark.

Reports print a table or, with --output, write JSON lines. Jobs print what they did as JSON.
"""

import argparse
import dataclasses
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from emberline.jobs import backfill, export, flow, load, publish, refresh, rollup
from emberline.operators import fleet
from emberline.operators.selection import TARGET_MODES
from emberline.plans import QUERIES, run_query
from emberline.session import build_session
from emberline.sources import documents, layouts
from emberline.sources.folder import DataFolder, stream_files
from emberline.sources.topics import Topic, open_topic
from emberline.streaming.catalog import STREAMS

# Report options, each exposed as a CLI flag of the same name.
REPORT_OPTIONS = {
    "service_name": {"help": "only this service, by its exact name"},
    "service_names": {"nargs": "+", "help": "the services to compare"},
    "error_code": {"help": "only this error code"},
    "limit": {"type": int, "help": "how many entries a ranking lists"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "where windows end (default: latest row)",
    },
    "start_time": {
        "type": datetime.fromisoformat,
        "help": "start of a time range, included",
    },
    "end_time": {
        "type": datetime.fromisoformat,
        "help": "end of a time range, included",
    },
    "time_window_days": {"type": int, "help": "window length of the weekly reports"},
    "time_window_hours": {"type": int, "help": "window length of the error budget"},
    "time_window_minutes": {
        "type": int,
        "help": "window length of the short-term reports",
    },
    "threshold_percent": {
        "type": float,
        "help": "the change or consumption worth listing",
    },
    "threshold_std": {
        "type": float,
        "help": "standard deviations that make an outlier",
    },
    "target_mode": {
        "choices": TARGET_MODES,
        "help": "what a target of 98 allows: 98 or 2 percent",
    },
}

_BATCH_TABLES = {layout.name: layout for layout in layouts.OUTPUT_LAYOUTS}
_STREAM_TABLES = {
    layout.name: layout for stream in STREAMS.values() for layout in stream.tables
}
_STORED_TABLES = _BATCH_TABLES | _STREAM_TABLES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    try:
        result = args.command(args)
    except ValueError as error:
        parser.exit(2, f"error: {error}\n")
    if isinstance(result, DataFrame) and args.output:
        export.export_json(result, args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(json.dumps(dataclasses.asdict(result), default=lambda dt: dt.isoformat()))


def _list_reports(_):
    """List the reports."""
    for name, report in sorted(QUERIES.items()):
        print(f"{name:31}{report.__doc__.splitlines()[0]}")


def _run_report(args):
    """Run a report by name."""
    options = {
        name: value
        for name in REPORT_OPTIONS
        if (value := vars(args)[name]) is not None
    }
    return run_query(build_session(), args.data, args.name, **options)


def _run_sql(args):
    """Run a read-only Spark SQL query on transaction_metrics."""
    return run_query(build_session(), args.data, "sql_query", statement=args.statement)


def _publish(args):
    """Publish saved API responses to a topic, one message per record."""
    responses = documents.read_responses(build_session(), args.source)
    return publish.publish_responses(
        responses, _open_topic_from_args(args), args.data and _folder(args)
    )


def _create_table(args):
    """Create the hourly table unless it exists."""
    print(json.dumps({"rows": load.create_metrics_table(_folder(args))}))


def _load(args):
    """Append the new messages of a topic to the hourly table."""
    return flow.load_new_messages(_open_topic_from_args(args), _folder(args))


def _upsert(args):
    """Merge the new messages of a topic into the hourly table, replacing restated hours."""
    return flow.upsert_new_messages(_open_topic_from_args(args), _folder(args))


def _compact(args):
    """Remove repeated hours from the hourly table."""
    return load.compact_metrics(_folder(args))


def _merge_small_files(args):
    """Merge the small files that a stream left in the hourly table, keeping every row."""
    print(json.dumps({"days_folded": load.merge_small_metrics_files(_folder(args))}))


def _backfill(args):
    """Join saved pages of the daily API and the hourly table into daily_history."""
    pages = documents.read_daily_pages(build_session(), args.source)
    return backfill.backfill_daily_history(pages, _folder(args), args.time_window_days)


def _rollup(args):
    """Bring the daily table up to date with the hourly one."""
    return rollup.roll_up_days(_folder(args), args.days)


def _refresh_logs(args):
    """Replace a log table by the valid hits of saved search exports."""
    exports = documents.read_search_exports(build_session(), args.source, args.kind)
    return refresh.refresh_logs(exports, _folder(args), args.kind)


def _split_hits(args):
    """Write exported hits to valid_hits and invalid_hits, leaving the log tables alone."""
    exports = documents.read_search_exports(build_session(), args.source, args.kind)
    return refresh.split_hits(exports, _folder(args))


def _refresh_daily(args):
    """Replace daily_records by the records of saved pages of the daily API."""
    pages = documents.read_daily_pages(build_session(), args.source)
    return refresh.refresh_daily_records(pages, _folder(args))


def _run_pipeline(args):
    """Publish saved responses, load the topic and report the burn rates."""
    folder = _folder(args)
    flow.publish_and_load(
        documents.read_responses(folder.spark, args.source),
        _open_topic_from_args(args),
        folder,
    )
    return fleet.burning_services(folder.read(layouts.METRICS))


def _run_stream(args):
    """Run a stream from where it last stopped."""
    stream, folder = STREAMS[args.name], _folder(args)
    if stream.source is layouts.MESSAGES:
        source_df = _open_topic_from_args(args).read_stream()
    else:
        source_df = stream_files(
            folder.spark, args.topic, stream.source, **dict(args.topic_option)
        )
    stream.start(source_df, folder, args.every).awaitTermination()


def _show_stream_table(args):
    """Show the table that a stream keeps current."""
    return STREAMS[args.name].read(_folder(args))


def _show_batch_table(args):
    """Show a table that a batch job wrote, such as the daily table or a quarantine."""
    return _folder(args).table(_BATCH_TABLES[args.table]).read()


def _list_superseded(args):
    """List the folders of a table that new readers no longer open."""
    for path in _folder(args).table(_STORED_TABLES[args.table]).superseded_folders():
        print(path)


def _folder(args) -> DataFolder:
    return DataFolder(build_session(), args.data)


def _open_topic_from_args(args) -> Topic:
    return open_topic(build_session(), args.topic, dict(args.topic_option))


def _build_parser() -> argparse.ArgumentParser:
    data, source, topic, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="the data folder")
    source.add_argument(
        "--source", required=True, help="a folder of JSON files or a .parquet table"
    )
    topic.add_argument(
        "--topic", required=True, help="kafka://host:port/name or a folder"
    )
    topic.add_argument(
        "--topic-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's Kafka connector or file stream source",
    )
    output.add_argument(
        "--output", help="a new folder for the whole result as JSON lines"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("reports", _list_reports)
    report_parser = add_command("report", _run_report, data, output)
    report_parser.add_argument("name", help="one of the names that `reports` lists")
    for name, settings in REPORT_OPTIONS.items():
        report_parser.add_argument(f"--{name.replace('_', '-')}", **settings)
    add_command("sql", _run_sql, data, output).add_argument("statement")
    add_command("publish", _publish, source, topic).add_argument(
        "--data",
        help="the data folder for records too large to send (default: scratch space)",
    )
    add_command("create-table", _create_table, data)
    add_command("load", _load, topic, data)
    add_command("upsert", _upsert, topic, data)
    add_command("compact", _compact, data)
    add_command("fold", _merge_small_files, data)
    add_command("backfill", _backfill, source, data).add_argument(
        "--time-window-days",
        type=int,
        default=30,
        help="the length of the trailing window",
    )
    add_command("rollup", _rollup, data).add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="default: the dates that changed",
    )
    for name, handler in (("refresh-logs", _refresh_logs), ("split-hits", _split_hits)):
        add_command(name, handler, source, data).add_argument(
            "kind", choices=layouts.LOGS_BY_KIND
        )
    add_command("refresh-daily", _refresh_daily, source, data)
    add_command("run", _run_pipeline, source, topic, data, output)
    stream_parser = add_command("stream", _run_stream, topic, data)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    add_command("live", _show_stream_table, data, output).add_argument(
        "name", choices=STREAMS
    )
    add_command("table", _show_batch_table, data, output).add_argument(
        "table", choices=_BATCH_TABLES
    )
    add_command("superseded", _list_superseded, data).add_argument(
        "table", choices=_STORED_TABLES
    )
    return parser
