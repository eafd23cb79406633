"""Derives the ticker universe and per-ticker attributes from the company table.

The table has no primary key, so it is always deduplicated by ticker before being joined to bars.
It grows with the market, so no join here forces a broadcast; Spark picks one when it is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barwright.defaults import POLL_LIMIT


def get_ticker_universe(tickers: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers."""
    return tickers.select("ticker").filter("ticker IS NOT NULL").distinct()


def get_limited_universe(tickers: DataFrame, limit: int = POLL_LIMIT) -> DataFrame:
    """Return the first ``limit`` tickers and their ``position``, sorted for determinism."""
    limited = get_ticker_universe(tickers).orderBy("ticker").limit(limit)
    return limited.selectExpr(
        "ticker", "bigint(row_number() OVER (ORDER BY ticker)) AS position"
    )


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the rows whose ticker appears in ``tickers``, which may contain duplicates."""
    return df.join(get_ticker_universe(tickers), "ticker", "left_semi")


def get_attribute_names(tickers: DataFrame) -> list[str]:
    """Return all column names except ``ticker`` and ``updated``, including any added later."""
    return [name for name in tickers.columns if name not in ("ticker", "updated")]


def profiles(tickers: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per listed ticker with the minimum non-null value of each attribute."""
    aggregates = [expr(f"min(`{name}`) AS `{name}`") for name in attributes]
    return tickers.filter("ticker IS NOT NULL").groupBy("ticker").agg(*aggregates)


def with_company_attributes(
    df: DataFrame, tickers: DataFrame, *attributes: str
) -> DataFrame:
    """Left join company attributes, which are null for unlisted tickers."""
    return df.join(profiles(tickers, *attributes), "ticker", "left")


def sectors(tickers: DataFrame) -> DataFrame:
    """Return the ``sector`` of each ticker that has one."""
    with_sector = tickers.filter("gics_sector IS NOT NULL")
    return profiles(with_sector, "gics_sector").withColumnRenamed(
        "gics_sector", "sector"
    )


def detect_ticker_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two company tables for added or removed tickers and changes of name or sector."""
    before, after = (
        profiles(table, "security", "gics_sector").selectExpr(
            "ticker",
            f"security AS {side}_security",
            f"gics_sector AS {side}_sector",
            f"true AS in_{side}",
        )
        for side, table in (("old", old), ("new", new))
    )
    diff = before.join(after, "ticker", "full").selectExpr(
        "ticker",
        """CASE WHEN in_old IS NULL THEN 'added'
                WHEN in_new IS NULL THEN 'removed'
                WHEN NOT (old_security <=> new_security AND old_sector <=> new_sector)
                THEN 'changed' END AS change_type""",
        "old_security",
        "new_security",
        "old_sector",
        "new_sector",
    )
    return diff.filter("change_type IS NOT NULL")
