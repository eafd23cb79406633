"""Nightly refresh of the company list, daily prices and the five derived tables."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce
from itertools import dropwhile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from barwright.functions.times import timestamp_literal
from barwright.plans import derived, loads
from barwright.schemas import COMPANY_COLUMNS
from barwright.sources import catalog
from barwright.sources.catalog import Table
from barwright.sources.store import Store

log = logging.getLogger(__name__)

# Tables in refresh order. Each table's control total is sum(abs(expression)).
_CONTROL_TOTAL_EXPRS = {
    catalog.TICKERS: "double(NULL)",
    catalog.PRICES: "close",
    catalog.DAILY_RETURNS: "daily_return",
    catalog.INDICATORS: "atr",
    catalog.TODAY_SNAPSHOT: "c52w_range",
    catalog.PRICE_ARRAYS: """aggregate(array_compact(one_month_prices), double(NULL),
                                       (total, close) -> coalesce(total, 0) + abs(close))""",
    catalog.PERIOD_RETURNS: "one_month_return",
}

STEPS = tuple(table.name for table in _CONTROL_TOTAL_EXPRS)


def refresh(
    store: Store,
    run_time: datetime,
    pages: DataFrame | None = None,
    feed: DataFrame | None = None,
    steps: Sequence[str] = STEPS,
    resume: bool = False,
    incremental: bool = False,
    company_columns: Sequence[str] = COMPANY_COLUMNS,
) -> None:
    """Run the given steps in dependency order, raising on the first failure.

    Each step reads its dependencies from the store and writes one table atomically, so an
    interrupted run can be recovered by rerunning it. With ``resume``, the run starts at the first
    incomplete step. A load is complete if its last write is stamped with ``run_time``, and a
    derived table is complete if its sources have not changed.

    With ``incremental``, returns and indicators are extended with the new bars instead of rebuilt.
    The ``tickers`` step requires ``pages`` and the ``prices`` step requires ``feed``.
    """
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(
            f"unknown steps {sorted(unknown_steps)}; the steps are {STEPS}"
        )
    if ("tickers" in steps and pages is None) or ("prices" in steps and feed is None):
        raise ValueError(
            "the tickers step needs pages, and the prices step needs the daily feed"
        )

    # Once a step has to run, all subsequent steps must run too.
    selected = (table for table in _CONTROL_TOTAL_EXPRS if table.name in steps)
    pending = list(
        dropwhile(
            lambda table: resume and _is_step_complete(store, table, run_time), selected
        )
    )
    log.info("steps to run: %s", ", ".join(map(str, pending)) or "none")

    def prepare_price_load() -> DataFrame:
        loads.get_high_water_marks(store, catalog.PRICES)
        return loads.prepare_daily_bars(store, feed)

    # Preparation that does not depend on the current step runs in a background thread.
    with ThreadPoolExecutor(1) as pool:
        inheritable = inheritable_thread_target(store.spark)
        prep_future = (
            pool.submit(inheritable(prepare_price_load))
            if catalog.PRICES in pending
            else None
        )
        for table in pending:
            if table == catalog.TICKERS:
                loads.load_tickers(store, pages, run_time, company_columns)
                continue
            prepared = prep_future and prep_future.result()
            if table == catalog.INDICATORS and table != pending[-1]:
                prep_future = pool.submit(
                    inheritable(derived.renew_figures), store, run_time
                )
            if table == catalog.PRICES:
                loads.append_daily_bars(
                    store, prepared, store.read(catalog.TICKERS), run_time
                )
            elif incremental and table in derived.INCREMENTAL_BUILDERS:
                derived.INCREMENTAL_BUILDERS[table](store, run_time)
            else:
                derived.rebuild(store, table, run_time)


def _is_step_complete(store: Store, table: Table, run_time: datetime) -> bool:
    if table in derived.DERIVED_TABLE_SPECS:
        return derived.is_up_to_date(store, table)
    if not store.exists(table):
        return False
    last_write = store.read(table, after=store.version(table).number - 1)
    return not last_write.filter(
        col("updated") == timestamp_literal(run_time)
    ).isEmpty()


def build_refresh_report(store: Store) -> DataFrame:
    """Return the row count, ticker count, latest date and control total of each stored table."""
    # Seed one row per table so that empty tables still appear in the report.
    table_names = explode(lit(list(STEPS))).alias("table_name")
    dfs = [
        store.spark.range(1, numPartitions=1).select(
            table_names, col("id").alias("rows")
        )
    ]
    for table, control_expr in _CONTROL_TOTAL_EXPRS.items():
        df = store.read(table)
        date_expr = "date" if "date" in df.columns else "date(NULL) AS date"
        name_expr = f"'{table.name}' AS table_name"
        dfs.append(
            df.selectExpr(
                name_expr,
                "ticker",
                date_expr,
                f"{control_expr} AS control",
                "1L AS rows",
            )
        )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return combined.groupBy("table_name").agg(
        expr("sum(rows) AS row_count"),
        expr("count(DISTINCT ticker) AS ticker_count"),
        expr("max(date) AS last_date"),
        expr("sum(abs(control)) AS control_total"),
    )
