"""Command-line interface. Run ``python -m seriesmill <command>``, or pass ``__main__.py`` to spark-submit."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesmill import schemas
from seriesmill.functions import labels
from seriesmill.functions.periods import utc_now
from seriesmill.jobs import nightly
from seriesmill.jobs.fetch import plan_due_requests, fetch
from seriesmill.jobs.restore import restore
from seriesmill.jobs.serving import publish_dashboard
from seriesmill.jobs.upserts import upsert_observations
from seriesmill.operators.charts import chart
from seriesmill.operators.constraints import count_store_violations
from seriesmill.operators.indicators import build_picker_list
from seriesmill.operators.loading import CleaningOptions
from seriesmill.operators.views import DEFAULT_START, Views
from seriesmill.plans import (
    dashboard,
    history,
    loads,
    models,
    payloads,
    quality,
    series,
    staging,
    streams,
)
from seriesmill.session import build_session
from seriesmill.sources import landing
from seriesmill.sources.catalog import read_config
from seriesmill.sources.files import read_parquet
from seriesmill.sources.providers import DEFAULT_INTERVAL, FULL_HISTORY_START, PROVIDERS
from seriesmill.sources.store import Store
from seriesmill.sources.table import read_table
from seriesmill.sources.web import HttpClient, Transport, download
from seriesmill.streaming.ingest import ingest_payloads

log = logging.getLogger(__name__)

QUERIES = {
    name: query
    for module in (
        dashboard,
        history,
        loads,
        models,
        payloads,
        quality,
        series,
        staging,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if "data_dir" in inspect.signature(query).parameters
}


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create any missing store tables, either empty or from existing Parquet data."""
    Store(spark, args.store).create(args.indicators, args.observations)


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch and land every series whose payload is missing or a day old. API keys are read from <SOURCE>_API_KEY."""
    config = read_config(spark, args.config)
    landing_zone = landing.LandingZone(spark, args.landing)
    now = utc_now()
    transport = _build_http_transport(config)
    return fetch(
        plan_due_requests(config, landing_zone, now, args.since, args.source_interval),
        transport,
        landing_zone,
        now,
    )


def _build_http_transport(config: DataFrame) -> Transport:
    api_keys = {
        name: api_key
        for name in PROVIDERS
        if (api_key := os.environ.get(f"{name}_API_KEY"))
    }
    for name in PROVIDERS.keys() - api_keys.keys():
        if not config.filter(config.indicator_source == name).isEmpty():
            raise SystemExit(f"set {name}_API_KEY")
    return partial(download, client=HttpClient(api_keys))


def _run_restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore the store from another store's export and count the export's constraint violations."""
    store = restore(
        spark, args.exported_indicators, args.exported_observations, args.store
    )
    return read_table(spark, f"{store.path}/export_violations").orderBy(
        "table_name", "rule"
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Add raw JSON files laid out as <files>/<source>/<series key>[@<suffix>].json to the landing zone."""
    landing.append_new_payloads(
        landing.read_json_files(spark, args.files), args.landing
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the nightly load, creating the store if needed, and count the series by status and reason."""
    store = Store(spark, args.store)
    if args.fetch:
        config = read_config(spark, args.config)
        landing_zone = landing.LandingZone(spark, args.landing)
        nightly.fetch_and_load(
            store,
            config,
            landing_zone,
            _build_http_transport(config),
            utc_now(),
            _build_cleaning_options(args),
        )
    else:
        nightly.bootstrap(
            spark, args.config, args.landing, store.path, _build_cleaning_options(args)
        )
    return (
        store.load_report.read()
        .groupBy("status", "reason")
        .count()
        .orderBy("status", "reason")
    )


def _load_and_publish(spark: SparkSession, args: Namespace) -> None:
    """Create the store, load it, and publish <store>/monthly_index."""
    nightly.refresh_and_publish(
        spark,
        args.config,
        args.landing,
        args.store,
        args.start,
        args.end,
        _build_cleaning_options(args),
    )


def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Load the payloads that have landed since the last run, or run continuously with --every."""
    read_stream = landing.stream_json_files if args.json else landing.stream_payloads
    payload_stream = read_stream(spark, args.landing, args.files_per_batch)
    config = read_config(spark, args.config)
    store = Store(spark, args.store).create()
    ingest_payloads(
        payload_stream,
        config,
        store,
        args.checkpoint,
        args.every,
        _build_cleaning_options(args),
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a date range from the latest payloads and list the changes."""
    config = read_config(spark, args.config)
    landed_payloads = landing.read_payloads(spark, args.landing)
    return nightly.backfill(
        Store(spark, args.store),
        config,
        landed_payloads,
        args.start,
        args.end,
        _build_cleaning_options(args),
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a Parquet table of cleaned rows."""
    schemas.require_columns(
        spark.read.parquet(args.rows), schemas.STORED_OBSERVATIONS.names
    )
    upsert_observations(
        Store(spark, args.store),
        read_parquet(spark, args.rows, schemas.STAGED_OBSERVATIONS),
    )


def _list(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored series by name."""
    return build_picker_list(Store(spark, args.store).read_indicators()).orderBy(
        "list_pos"
    )


def _chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the data points for one chart."""
    store = Store(spark, args.store)
    selection = (args.ids, args.start, args.end, args.interval, args.transformation)
    chart_data = chart(store.read_observations(), store.read_indicators(), *selection)
    axis = chart_data.axis().first()
    if axis.y_label is None:
        log.warning("these series have no data in this range")
    elif axis.mixed_units:
        log.warning(
            "these series have different units; base 100 or percentage change compares them better"
        )
    log.info("%s, in %s", chart_data.title, axis.y_label)
    return chart_data.rows


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Publish <store>/chart_rows and <store>/view_status for a table of dashboard selections."""
    store = Store(spark, args.store)
    requests = read_parquet(spark, args.requests, schemas.VIEW_REQUESTS)
    picks = read_parquet(spark, args.picks, schemas.VIEW_PICKS)
    publish_dashboard(
        Views(requests, picks, store.read_indicators()),
        store.read_observations(),
        store.path,
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Fail if the store violates any not-null, unique or foreign key constraint."""
    store = Store(spark, args.store)
    if (
        violations := count_store_violations(
            store.read_indicators(), store.read_observations()
        )
        .filter("n_keys > 0")
        .collect()
    ):
        raise SystemExit(
            "\n".join(
                f"{table}: {count} keys break {rule}"
                for table, rule, count in violations
            )
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact past upserts into the observations table and print the folders no longer referenced by any table."""
    store = Store(spark, args.store)
    if args.settle:
        store.settle()
    store.observations.compact()
    for table in store.tables():
        for folder in table.unused_folders():
            print(folder)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return QUERIES[args.name](spark, args.data)


def _build_cleaning_options(args: Namespace) -> CleaningOptions:
    return CleaningOptions(args.date_format, args.fill_by_date)


def _parse_date_arg(text: str) -> date:
    return utc_now().date() if text == "today" else date.fromisoformat(text)


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "folder with the input tables, each as <name>.parquet",
    },
    "--store": {"required": True, "help": "folder of the store"},
    "--landing": {"required": True, "help": "folder of the landed payloads"},
    "--config": {
        "help": "series to load, as .csv, .jsonl or Parquet (default: the built-in list)"
    },
    "--date-format": {
        "help": "a date format to accept besides year-month-day, such as MM/dd/yyyy"
    },
    "--fill-by-date": {
        "action": "store_true",
        "help": "fill gaps in date order instead of the order sent",
    },
    "--indicators": {"help": "Parquet data to start the indicators table from"},
    "--observations": {"help": "Parquet data to start the observations table from"},
    "--exported-indicators": {
        "required": True,
        "help": "Parquet export of a series table, with row_id",
    },
    "--exported-observations": {
        "required": True,
        "help": "Parquet export of its values, with row_id",
    },
    "--fetch": {
        "action": "store_true",
        "help": "first fetch what is due, and load nothing stale",
    },
    "--files": {"required": True, "help": "folder of JSON files"},
    "--rows": {"required": True, "help": "Parquet table of staged rows"},
    "--requests": {"required": True, "help": "Parquet table of view requests"},
    "--picks": {
        "required": True,
        "help": "Parquet table of the series picked in each view",
    },
    "--since": {
        "default": FULL_HISTORY_START,
        "help": "first day to ask for (default: all history)",
    },
    "--source-interval": {
        "default": DEFAULT_INTERVAL,
        "help": "spacing to ask for (default: %(default)s)",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--json": {
        "action": "store_true",
        "help": "the landing folder holds loose JSON files, as 'land' reads them",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files (default: of 1 GB)",
    },
    "--every": {
        "help": "keep running, with this time between batches, such as '1 minute'"
    },
    "--ids": {
        "required": True,
        "type": int,
        "nargs": "+",
        "help": "indicator ids, as 'list' shows them",
    },
    "--start": {
        "type": _parse_date_arg,
        "default": DEFAULT_START,
        "help": "first day (default: %(default)s)",
    },
    "--end": {
        "type": _parse_date_arg,
        "default": "today",
        "help": "last day (default: %(default)s)",
    },
    "--interval": {"choices": labels.INTERVALS, "default": labels.DAILY},
    "--transformation": {"choices": labels.TRANSFORMATIONS, "default": labels.ABSOLUTE},
    "--settle": {"action": "store_true", "help": "also make streamed fetches final"},
    "--out": {
        "help": "write all result rows as Parquet to this new folder, instead of showing the first"
    },
    "--show": {
        "type": int,
        "default": 40,
        "help": "number of rows to show (default: %(default)s)",
    },
}
_LOAD_OPTIONS = ("--config", "--landing", "--store")
_CLEANING_OPTIONS = ("--date-format", "--fill-by-date")
_DATE_RANGE_OPTIONS = ("--start", "--end")
_OUTPUT_OPTIONS = ("--out", "--show")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], Sequence[str]]
] = {
    "init": (_init, ("--store", "--indicators", "--observations")),
    "restore": (
        _run_restore,
        (
            "--exported-indicators",
            "--exported-observations",
            "--store",
            *_OUTPUT_OPTIONS,
        ),
    ),
    "fetch": (
        _fetch,
        ("--config", "--landing", "--since", "--source-interval", *_OUTPUT_OPTIONS),
    ),
    "land": (_land, ("--files", "--landing")),
    "load": (_load, (*_LOAD_OPTIONS, "--fetch", *_CLEANING_OPTIONS, *_OUTPUT_OPTIONS)),
    "start": (
        _load_and_publish,
        (*_LOAD_OPTIONS, *_CLEANING_OPTIONS, *_DATE_RANGE_OPTIONS),
    ),
    "follow": (
        _stream_load,
        (
            *_LOAD_OPTIONS,
            *_CLEANING_OPTIONS,
            "--checkpoint",
            "--json",
            "--every",
            "--files-per-batch",
        ),
    ),
    "backfill": (
        _backfill,
        (*_LOAD_OPTIONS, *_CLEANING_OPTIONS, *_DATE_RANGE_OPTIONS, *_OUTPUT_OPTIONS),
    ),
    "upsert": (_upsert, ("--store", "--rows")),
    "list": (_list, ("--store", *_OUTPUT_OPTIONS)),
    "chart": (
        _chart,
        (
            "--store",
            "--ids",
            *_DATE_RANGE_OPTIONS,
            "--interval",
            "--transformation",
            *_OUTPUT_OPTIONS,
        ),
    ),
    "serve": (_serve, ("--store", "--requests", "--picks")),
    "check": (_check, ("--store",)),
    "compact": (_compact, ("--store", "--settle")),
    "query": (_query, ("name", "--data", *_OUTPUT_OPTIONS)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seriesmill", description="Load, store and serve indicator time series."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid data is quarantined and reported; any other failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seriesmill").setLevel(logging.INFO)
    settings = dict(pair.split("=", 1) for pair in args.conf)
    result = args.run(
        SparkSession.getActiveSession() or build_session(settings=settings), args
    )
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
