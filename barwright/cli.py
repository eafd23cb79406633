"""The command line: ``python -m barwright COMMAND --store FOLDER ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from barwright import defaults, schemas
from barwright.functions.times import to_utc, subtract_months
from barwright.operators import views
from barwright.operators.companies import get_limited_universe
from barwright.plans import loads, maintenance, serving
from barwright.plans.refresh import STEPS, refresh, build_refresh_report
from barwright.queries import all_queries
from barwright.session import build_session
from barwright.sources import catalog
from barwright.sources.inputs import read_input, read_pages
from barwright.sources.landed import read_landing_zone
from barwright.sources.store import Store
from barwright.streaming import live, windows
from barwright.streaming.loads import stream_daily_prices, stream_intraday_prices
from barwright.streaming.runner import write_heartbeat, read_deliveries, await_queries

_IMPORTABLE_TABLES = {
    table.name: table for table in (catalog.TICKERS, catalog.PRICES, catalog.INTRADAY)
}

# Each streaming job and the schema of the files that it reads.
_STREAM_SCHEMAS = {
    "daily-prices": schemas.DAILY_FEED,
    "intraday-prices": schemas.INTRADAY_RESPONSES,
    "interval-bars": schemas.INTRADAY_FEED,
    "sector-turnover": schemas.INTRADAY_FEED,
    "feed-sessions": schemas.INTRADAY_FEED,
    "quotes": schemas.INTRADAY_FEED,
    "band-alerts": schemas.INTRADAY_FEED,
    "indicators": schemas.PRICES,
}

# The two loads need each delivery whole; the other jobs take a backlog a few files at a time.
_UNTHROTTLED_STREAMS = ("daily-prices", "intraday-prices")


def _instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _read_daily_feed(store: Store, options: argparse.Namespace) -> DataFrame:
    if options.landed:
        return read_landing_zone(store.spark, options.landed).drop("file_format")
    return read_input(store.spark, options.inputs, "daily_feed")


def _import(store: Store, options: argparse.Namespace) -> None:
    """Start a store from existing tables."""
    for name in options.tables:
        rows = read_input(store.spark, options.inputs, name, declared=name != "tickers")
        store.replace(_IMPORTABLE_TABLES[name], rows)


def _refresh(store: Store, options: argparse.Namespace) -> DataFrame | None:
    """Run the nightly refresh, or some of its steps."""
    steps = options.step or STEPS
    pages = feed = None
    if "tickers" in steps:
        pages = read_pages(store.spark, options.inputs)
    if "prices" in steps:
        feed = _read_daily_feed(store, options)
    refresh(
        store,
        options.run_time,
        pages,
        feed,
        steps,
        resume=options.resume,
        incremental=options.incremental,
        company_columns=(*schemas.COMPANY_COLUMNS, *options.column),
    )
    return None if options.step else build_refresh_report(store)


def _load_intraday(store: Store, options: argparse.Namespace) -> None:
    """Append new intraday bars, from the feed's answers or rolled up from fine bars."""
    tickers = store.read(catalog.TICKERS)
    if options.limit:
        tickers = get_limited_universe(tickers, options.limit)
    if options.roll_up:
        feed = read_input(store.spark, options.inputs, "intraday_feed")
        loads.load_intraday_rollup(
            store, feed, tickers, options.run_time, options.roll_up, options.period
        )
    else:
        responses = read_input(store.spark, options.inputs, "intraday_responses")
        loads.load_intraday_prices(
            store, responses, tickers, options.run_time, options.period
        )


def _attributes(store: Store, options: argparse.Namespace) -> None:
    """Store every column that the member-list pages carry."""
    loads.load_company_attributes(
        store, read_pages(store.spark, options.inputs), options.run_time
    )


def _merge(store: Store, options: argparse.Namespace) -> None:
    """Apply revised bars and gap fills from the daily feed."""
    tickers = store.read(catalog.TICKERS)
    maintenance.upsert_revised_bars(
        store, _read_daily_feed(store, options), tickers, options.run_time
    )


def _compact(store: Store, _: argparse.Namespace) -> DataFrame:
    """Rewrite the prices without repeated keys."""
    return maintenance.compact_prices(store).orderBy("bar_year")


def _audit(store: Store, options: argparse.Namespace) -> DataFrame:
    """Check the stored prices and set the faulty rows aside."""
    prices = store.read(catalog.PRICES)
    tickers = store.read(catalog.TICKERS)
    return maintenance.audit_prices(store, prices, tickers, options.run_time.date())


def _history(store: Store, options: argparse.Namespace) -> None:
    """Merge newly downloaded pages into the membership history."""
    pages = read_pages(store.spark, options.inputs)
    maintenance.merge_constituent_history(store, pages)


def _screener(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show the stock screener."""
    return serving.read_screener(store, options.sector, options.sort_by)


def _chart(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show one ticker's recent bars with their bands."""
    return serving.read_stock_chart(
        store, options.ticker, options.run_time.date(), options.months
    )


def _indicators(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show one ticker's recent indicators."""
    return serving.read_indicator_history(
        store, options.ticker, options.run_time.date(), options.months
    )


def _choices(store: Store, _: argparse.Namespace) -> DataFrame:
    """Show the sectors and tickers that can be chosen."""
    return serving.choices(store)


def _dashboard(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show the recent bars and indicators of a ticker, a sector or the whole market."""
    as_of = options.as_of or options.run_time.date()
    rows = serving.read_dashboard(
        store, as_of, options.months, options.ticker, options.sector
    )
    return rows.orderBy("ticker", "date")


def _headline(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show one ticker's row of the screener."""
    return serving.read_ticker_summary(store, options.ticker)


def _sectors(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show the mean returns of each sector."""
    if options.period:
        return serving.read_sector_chart(store, options.period)
    return serving.read_sector_returns(store)


def _table(store: Store, options: argparse.Namespace) -> DataFrame:
    """Show a stored table."""
    return store.scan(options.layer, options.name)


def _consolidate(store: Store, options: argparse.Namespace) -> None:
    """Rewrite a table that has gathered many small writes as one."""
    store.consolidate(catalog.find_table(options.layer, options.name))


def _stream(store: Store, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in a folder."""
    schema = _STREAM_SCHEMAS[options.job]
    paced = options.job not in _UNTHROTTLED_STREAMS
    rows = read_deliveries(store.spark, options.landing, schema, paced)
    today = options.run_time.date()
    every = options.every
    match options.job:
        case "daily-prices":
            queries = stream_daily_prices(
                store, rows, store.read(catalog.TICKERS), today, every
            )
        case "intraday-prices":
            tickers = store.read(catalog.TICKERS)
            queries = stream_intraday_prices(
                store, rows, tickers, options.interval, every
            )
        case "interval-bars":
            queries = windows.stream_interval_bars(
                store, rows, options.interval, every=every
            )
        case "sector-turnover":
            tickers = store.read(catalog.TICKERS)
            queries = windows.stream_sector_turnover(store, rows, tickers, every=every)
        case "feed-sessions":
            queries = windows.stream_feed_sessions(store, rows, every=every)
        case "quotes":
            closes = live.build_previous_close_lookup(
                store.read(catalog.INDICATORS), subtract_months(today, 1)
            )
            queries = live.stream_live_snapshot(store, rows, closes, every)
        case "band-alerts":
            bands = live.build_previous_band_lookup(
                store.read(catalog.INDICATORS), subtract_months(today, 1)
            )
            queries = live.stream_band_alerts(store, rows, bands, every)
        case _:
            queries = live.stream_indicators(store, rows, every)
    await_queries(queries)


def _heartbeat(store: Store, options: argparse.Namespace) -> None:
    """Tell the windowed streams that the feed has been quiet up to the run time."""
    write_heartbeat(store.spark, options.landing, options.run_time)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of inputs."""
    query = all_queries()[options.name]
    return query(
        spark,
        options.inputs,
        *(getattr(options, p.name) for p in _get_query_parameters(query)),
    )


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Those after the session and the folder."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_query_subcommands(
    parser: argparse.ArgumentParser, *parents: argparse.ArgumentParser
) -> None:
    """Give each query a subcommand with an option for each of its parameters."""
    readers = {datetime: _instant, date: date.fromisoformat}
    names = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in all_queries().items():
        added = names.add_parser(name, description=query.__doc__, parents=parents)
        for parameter in _get_query_parameters(query):
            kind = (*get_args(parameter.annotation), parameter.annotation)[0]
            flag = f"--{parameter.name.replace('_', '-')}"
            added.add_argument(
                flag, type=readers.get(kind, kind), default=parameter.default
            )


def _build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--output", help="new folder for the whole result, as Parquet")
    result.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    common = argparse.ArgumentParser(add_help=False, parents=[result])
    common.add_argument("--store", required=True, help="folder of the store")
    common.add_argument(
        "--run-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO date and time that the run stands for (default: now)",
    )
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--inputs", default=".", help="folder with the NAME.parquet input tables"
    )
    feed = argparse.ArgumentParser(add_help=False, parents=[inputs])
    feed.add_argument(
        "--landed", help="read the daily feed from CSV, JSON and Parquet deliveries"
    )
    months = argparse.ArgumentParser(add_help=False)
    months.add_argument("--months", type=int, default=defaults.CHART_MONTHS)
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="folder in which deliveries land"
    )

    parser = argparse.ArgumentParser(
        prog="barwright", description="Price bar jobs on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, parents=[common, *parents])
        added.set_defaults(run=run)
        return added

    command(_import, inputs).add_argument(
        "tables", nargs="+", choices=_IMPORTABLE_TABLES
    )
    nightly = command(_refresh, feed)
    nightly.add_argument(
        "--step", action="append", choices=STEPS, help="run only this step"
    )
    nightly.add_argument(
        "--resume", action="store_true", help="skip the steps already done"
    )
    nightly.add_argument(
        "--column", action="append", default=[], help="extra page column to keep"
    )
    nightly.add_argument(
        "--incremental", action="store_true", help="extend the per-bar tables"
    )
    intraday = command(_load_intraday, inputs)
    intraday.add_argument(
        "--period", default=defaults.INTRADAY_PERIOD, help="such as 1d or 1mo"
    )
    intraday.add_argument(
        "--roll-up", metavar="INTERVAL", help="build bars this wide, such as 5m"
    )
    intraday.add_argument("--limit", type=int, help="load only this many tickers")
    command(_attributes, inputs)
    command(_merge, feed)
    command(_compact)
    command(_audit)
    command(_history, inputs)
    screener = command(_screener)
    screener.add_argument("--sector", default=views.ALL_SECTORS)
    screener.add_argument("--sort-by", choices=views.SORT_COLUMNS)
    command(_chart, months).add_argument("ticker")
    command(_indicators, months).add_argument("ticker")
    command(_choices)
    dashboard = command(_dashboard, months)
    dashboard.add_argument("--ticker")
    dashboard.add_argument("--sector")
    dashboard.add_argument(
        "--as-of", type=date.fromisoformat, help="default: the run's day"
    )
    command(_headline).add_argument("ticker")
    command(_sectors).add_argument("--period", choices=views.PERIOD_COLUMNS)
    for on_table in (command(_table), command(_consolidate)):
        on_table.add_argument("layer")
        on_table.add_argument("name")
    stream = command(_stream, landing)
    stream.add_argument("job", choices=_STREAM_SCHEMAS)
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute", say'
    )
    stream.add_argument(
        "--interval", default=defaults.INTRADAY_INTERVAL, help="width of a bar"
    )
    command(_heartbeat, landing)
    query = commands.add_parser("query", help=_query.__doc__)
    _add_query_subcommands(query, result, inputs)
    query.set_defaults(run=_query, store=None)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. A failure raises, so the process ends with an error status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    spark = spark or build_session()
    result = options.run(
        Store(spark, options.store) if options.store else spark, options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)
