"""Parses raw feed records into typed bars, flagging invalid records with a ``reject_reason``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from barwright.functions.numbers import finite_or_null
from barwright.functions.parsing import (
    is_missing_number,
    parse_day,
    parse_instant,
    parse_number,
    parse_whole_number,
    truncate_to_whole,
)
from barwright.schemas import BAR_VALUES, MALFORMED, PRICE_COLUMNS

_PARSERS = {
    "date": parse_day,
    **dict.fromkeys(PRICE_COLUMNS, parse_number),
    "volume": parse_whole_number,
}


def get_valid_rows(conformed: DataFrame) -> DataFrame:
    """Return the valid rows without the ``raw`` and ``reject_reason`` columns."""
    return conformed.filter("reject_reason IS NULL").drop("raw", "reject_reason")


def _with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns while blocking predicate pushdown, so later filters do not re-parse the text.

    The optimizer inlines a projection's expressions into every filter above it. It cannot do that
    with the output of a generator, and this one yields exactly one row per input row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def conform_daily_bars(feed: DataFrame) -> DataFrame:
    """Parse the date and OHLCV strings of raw daily rows. Other columns pass through.

    A missing number is valid and becomes null. ``reject_reason`` is ``malformed`` or the first
    invalid column's name. A rejected row has no typed values, and keeps its original in ``raw``.
    """
    if "malformed" not in feed.columns:
        feed = feed.withColumn("malformed", lit(None).cast(MALFORMED))
    trimmed = {name: trim(name) for name in _PARSERS}
    typed = {f"typed_{name}": parse(trimmed[name]) for name, parse in _PARSERS.items()}
    reason = when(isnotnull("malformed"), "malformed")
    reason = reason.when(expr("ticker IS NULL OR trim(ticker) = ''"), "ticker")
    reason = reason.when(isnull("typed_date"), "date")
    for name in BAR_VALUES:
        reason = reason.when(
            isnull(f"typed_{name}") & ~is_missing_number(trimmed[name]), name
        )
    validated = _with_columns_no_pushdown(
        _with_columns_no_pushdown(feed, typed), {"reject_reason": reason}
    )
    columns = [
        (
            f"if(reject_reason IS NULL, typed_{name}, NULL) AS {name}"
            if name in _PARSERS
            else name
        )
        for name in feed.columns
        if name != "malformed"
    ]
    raw = f"if(reject_reason IS NULL, NULL, struct({', '.join(feed.columns)})) AS raw"
    return validated.selectExpr(*columns, raw, "reject_reason")


def get_rejected_daily_rows(conformed: DataFrame) -> DataFrame:
    """Return the rejected daily rows with their raw values and ``reject_reason``."""
    return conformed.filter("reject_reason IS NOT NULL").select(
        "raw.*", "reject_reason"
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode each response into one typed row per bar, with its 1-based ``position``.

    Cells are mapped to columns by the first level of the response's headers, regardless of order.
    A failed call produces a single rejected row at position 0.
    """
    column_indexes = [
        f"int(array_position(headers.field, '{name.title()}')) - 1 AS {name}_place"
        for name in BAR_VALUES
    ]
    exploded = (
        responses.selectExpr("* EXCEPT (headers)", *column_indexes)
        .selectExpr(
            "* EXCEPT (bars)",
            "posexplode_outer(if(error_text IS NULL, bars, NULL)) AS (n, bar)",
        )
        .filter("n IS NOT NULL OR error_text IS NOT NULL")
        .selectExpr("* EXCEPT (bar)", "bar.datetime AS time_text", "bar.cells")
    )
    cells = {name: expr(f"get(cells, {name}_place)") for name in BAR_VALUES}
    reason = "CASE WHEN n IS NULL THEN 'failed_call' WHEN datetime IS NULL THEN 'datetime' END"
    return _with_columns_no_pushdown(
        exploded, {"datetime": parse_instant(col("time_text"))}
    ).select(
        "response_id",
        expr("coalesce(n + 1, 0) AS position"),
        "ticker",
        "datetime",
        *(finite_or_null(cells[name]).alias(name) for name in PRICE_COLUMNS),
        truncate_to_whole(cells["volume"]).alias("volume"),
        "fetched_at",
        expr("if(datetime IS NULL, struct(error_text, time_text, cells), NULL) AS raw"),
        expr(reason).alias("reject_reason"),
    )


def get_rejected_responses(flattened: DataFrame) -> DataFrame:
    """Return failed calls and unparseable bars with their raw values and ``reject_reason``."""
    return flattened.filter("reject_reason IS NOT NULL").select(
        "response_id", "position", "ticker", "fetched_at", "raw.*", "reject_reason"
    )


def get_null_key_rows(feed: DataFrame) -> DataFrame:
    """Return intraday feed rows with a null ticker or timestamp, adding a ``reject_reason``."""
    reason = expr("if(ticker IS NULL, 'ticker', 'datetime')")
    return feed.filter("ticker IS NULL OR datetime IS NULL").withColumn(
        "reject_reason", reason
    )
