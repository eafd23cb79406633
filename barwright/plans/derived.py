"""Full rebuilds of the five derived tables, and incremental updates of the two large ones."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from barwright.defaults import YEAR_BARS
from barwright.operators.bars import deduplicate_daily_bars
from barwright.operators.indicators import build_indicator_table, with_indicators
from barwright.operators.returns import daily_returns
from barwright.operators.snapshots import (
    select_price_arrays,
    join_latest_indicators,
    select_period_returns,
    select_snapshot_columns,
    ticker_figures,
)
from barwright.operators.windows import repartition_by_ticker, with_lookback
from barwright.plans.recent import RecentBars
from barwright.schemas import BAR_VALUES, DAILY_KEY
from barwright.sources.catalog import (
    DAILY_RETURNS,
    INDICATORS,
    PERIOD_RETURNS,
    PRICE_ARRAYS,
    PRICES,
    RECENT_BARS,
    TICKER_FIGURES,
    TICKERS,
    TODAY_SNAPSHOT,
    Table,
)
from barwright.sources.store import Store, WriteResult


class DerivedTableSpec(NamedTuple):
    """A derived table's source tables and its builder, ``build(run_time, *source_dfs)``."""

    sources: tuple[Table, ...]
    build: Callable[..., DataFrame]


# In dependency order: every table is listed after its sources.
DERIVED_TABLE_SPECS = {
    DAILY_RETURNS: DerivedTableSpec(
        (PRICES,),
        lambda _, prices: daily_returns(
            repartition_by_ticker(deduplicate_daily_bars(prices))
        ),
    ),
    INDICATORS: DerivedTableSpec(
        (DAILY_RETURNS,),
        lambda run_time, returns: build_indicator_table(
            with_indicators(repartition_by_ticker(returns)), run_time
        ),
    ),
    # Intermediate table that lets the three per-ticker tables share one scan of the history.
    TICKER_FIGURES: DerivedTableSpec(
        (DAILY_RETURNS, TICKERS),
        lambda _, returns, tickers: ticker_figures(
            repartition_by_ticker(returns), tickers
        ),
    ),
    TODAY_SNAPSHOT: DerivedTableSpec(
        (TICKER_FIGURES, INDICATORS),
        lambda run_time, metrics, indicators: select_snapshot_columns(
            join_latest_indicators(metrics, indicators), run_time
        ),
    ),
    PRICE_ARRAYS: DerivedTableSpec(
        (TICKER_FIGURES,), lambda _, metrics: select_price_arrays(metrics)
    ),
    PERIOD_RETURNS: DerivedTableSpec(
        (TICKER_FIGURES,), lambda _, metrics: select_period_returns(metrics)
    ),
}

_RECENT_BARS_SPEC = RecentBars(
    DAILY_RETURNS, RECENT_BARS, (*DAILY_KEY, *BAR_VALUES, "updated"), YEAR_BARS - 1
)


def is_up_to_date(store: Store, table: Table) -> bool:
    """Return whether a derived table was built from the current versions of its sources."""
    sources = DERIVED_TABLE_SPECS[table].sources
    if TICKER_FIGURES in sources and not is_up_to_date(store, TICKER_FIGURES):
        return False
    return store.version(table).built_from == store.version_numbers(*sources)


def renew_figures(store: Store, run_time: datetime) -> None:
    """Rebuild the intermediate ``TICKER_FIGURES`` table if its sources have changed."""
    if not is_up_to_date(store, TICKER_FIGURES):
        rebuild(store, TICKER_FIGURES, run_time)


def rebuild(store: Store, table: Table, run_time: datetime) -> WriteResult:
    """Recompute a derived table from its source tables and overwrite it."""
    sources, build = DERIVED_TABLE_SPECS[table]
    if TICKER_FIGURES in sources:
        renew_figures(store, run_time)
    versions = store.version_numbers(*sources)
    return store.replace(
        table, build(run_time, *map(store.read, sources)), built_from=versions
    )


def _append_incremental(
    store: Store,
    table: Table,
    run_time: datetime,
    transform: Callable[[DataFrame], DataFrame],
) -> WriteResult:
    (source,) = DERIVED_TABLE_SPECS[table].sources
    changes = store.changes(source, since_build_of=table)
    if changes.is_whole_table:
        return rebuild(store, table, run_time)
    return store.append(table, transform(changes.rows), built_from=changes.built_from)


def extend_returns(store: Store, run_time: datetime) -> WriteResult:
    """Append returns for the bars loaded since the table was last written.

    Loads only append later bars, so existing rows do not change. If the prices were overwritten in
    the meantime, earlier bars may have changed too, and the table is rebuilt instead.
    """

    def compute_new_returns(new_bars: DataFrame) -> DataFrame:
        bars = with_lookback(
            deduplicate_daily_bars(new_bars), _RECENT_BARS_SPEC.read(store), 1
        )
        return daily_returns(bars).filter("is_new").drop("is_new")

    return _append_incremental(store, DAILY_RETURNS, run_time, compute_new_returns)


def extend_indicators(store: Store, run_time: datetime) -> WriteResult:
    """Append indicators for new returns, reading lookback rows only from the recent bars table."""

    def compute_new_indicators(new_returns: DataFrame) -> DataFrame:
        bars = with_lookback(
            new_returns.drop("daily_return"),
            _RECENT_BARS_SPEC.read(store),
            _RECENT_BARS_SPEC.count,
        )
        return build_indicator_table(with_indicators(bars).filter("is_new"), run_time)

    write_result = _append_incremental(
        store, INDICATORS, run_time, compute_new_indicators
    )
    # Advance last: the oldest recent bars are needed for lookback until both tables are updated.
    _RECENT_BARS_SPEC.advance(store)
    return write_result


# Tables with one row per bar, which can be updated incrementally without a full rebuild.
INCREMENTAL_BUILDERS = {DAILY_RETURNS: extend_returns, INDICATORS: extend_indicators}
