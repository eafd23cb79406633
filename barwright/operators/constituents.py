"""Parses downloaded constituent lists and tracks company attributes and membership over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    ceil,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    pmod,
    transform,
    xxhash64,
)

from barwright.functions.parsing import column_name
from barwright.functions.times import utc_date
from barwright.operators.bars import get_latest_records
from barwright.operators.companies import get_attribute_names
from barwright.operators.graph import with_component
from barwright.operators.ranking import with_position
from barwright.operators.returns import get_non_null_returns
from barwright.operators.skew import salted_join, with_group_aggregate
from barwright.schemas import COMPANY_COLUMNS, CONSTITUENT_HISTORY, create_empty_df
from barwright.sources.html_tables import extract_first_table
from barwright.sources.scratch import checkpoint

_DOWNLOAD_ORDER = "struct(fetched_at, page_id)"
_MEMBERSHIP_KEY = ("list_name", "ticker", "gics_sector")

# Pages with more distinct columns than this are treated as malformed.
MAX_ATTRIBUTES = 1_000

# Target number of a ticker's membership intervals per task in the salted join with returns.
_INTERVALS_PER_TASK = 2_000


def page_tables(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with the ``headers`` and data ``rows`` of its first table."""
    return pages.withColumn("cells", extract_first_table("html")).selectExpr(
        "* EXCEPT (html, cells)",
        "get(cells, 0) AS headers",
        "slice(cells, 2, size(cells)) AS rows",
    )


def parse_successful_pages(pages: DataFrame) -> DataFrame:
    """Like :func:`page_tables`, but non-200 pages are not parsed and get a null table."""
    return page_tables(
        pages.withColumn("html", expr("if(http_status = 200, html, NULL)"))
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per page, data row and header. Missing cells are null; extras are dropped."""
    rows = page_tables(pages).selectExpr(
        "page_id", "headers", "posexplode(rows) AS (r, cells)"
    )
    return rows.selectExpr(
        "page_id", "r", "cells", "posexplode(headers) AS (c, header)"
    ).select(
        "page_id",
        expr("r + 1 AS row_no"),
        expr("c + 1 AS column_no"),
        "header",
        column_name(col("header")).alias("column_name"),
        expr("get(cells, c) AS cell_text"),
    )


def extract_member_lists(
    tables: DataFrame, columns: Sequence[str] | None = COMPANY_COLUMNS
) -> DataFrame:
    """Extract ``members`` from :func:`page_tables` output; invalid pages get a ``reject_reason``.

    A member is a table row with a ticker. Each of ``columns`` is read from the first header whose
    normalized name matches, ignoring case, or is null if none does. If ``columns`` is None, each
    member holds all its ``cells`` and their column ``names``.
    """
    names = transform("headers", lambda header: lower(column_name(header)))
    selected_columns = ("ticker", *(columns or ()))
    column_indexes = [
        (array_position("names", name.lower()) - 1).cast("int")
        for name in selected_columns
    ]
    fields = ", ".join(
        f"get(cells, places[{i}]) AS `{name}`"
        for i, name in enumerate(selected_columns)
    )
    if columns is None:
        fields += ", names, cells AS cells"
    members = (
        f"filter(transform(rows, cells -> struct({fields})), m -> m.ticker IS NOT NULL)"
    )
    reason = """CASE WHEN NOT http_status <=> 200 THEN 'http_status'
                     WHEN headers IS NULL THEN 'no_table'
                     WHEN size(members) = 0 THEN 'no_members' END"""
    return (
        tables.withColumn("names", names)
        .withColumn("places", array(*column_indexes))
        .withColumn("members", expr(members))
        .withColumn("reject_reason", expr(reason))
        .drop("headers", "rows", "names", "places")
    )


def get_valid_pages(member_lists: DataFrame) -> DataFrame:
    """Return the pages that were downloaded successfully and contain at least one member."""
    valid_pages = member_lists.filter("reject_reason IS NULL")
    return valid_pages.select("list_name", "fetched_at", "page_id", "members")


def get_rejected_pages(member_lists: DataFrame) -> DataFrame:
    """Return the rejected pages with their ``reject_reason``."""
    return member_lists.filter("reject_reason IS NOT NULL").drop("members")


def get_current_companies(valid_pages: DataFrame) -> DataFrame:
    """Return one row per ticker across the latest pages of all lists.

    A duplicated ticker resolves to its first row on the most recent of those pages containing it.
    """
    members = get_latest_records(
        valid_pages, ["list_name"], _DOWNLOAD_ORDER
    ).selectExpr("fetched_at", "page_id", "posexplode(members) AS (place, member)")
    deduplicated = members.groupBy("member.ticker").agg(
        expr("max_by(member, struct(fetched_at, page_id, -place)) AS member")
    )
    return deduplicated.select("member.*")


def pivot_attributes(companies: DataFrame) -> DataFrame:
    """Pivot the ``names`` and ``cells`` arrays into one column per distinct attribute name."""
    names = companies.select(explode("names").alias("name")).distinct()
    attributes = names.filter("name NOT IN ('ticker', 'updated')").take(
        MAX_ATTRIBUTES + 1
    )
    if len(attributes) > MAX_ATTRIBUTES:
        raise ValueError(f"the pages have more than {MAX_ATTRIBUTES} different columns")
    columns = (
        get("cells", array_position("names", name).cast("int") - 1).alias(name)
        for (name,) in sorted(attributes)
    )
    return companies.select("ticker", *columns)


def unpivot_attributes(companies: DataFrame) -> DataFrame:
    """Unpivot a company table with any column names to one row per ticker and ``attribute``."""
    names = get_attribute_names(companies)
    values = array(*(f"`{name.replace('`', '``')}`" for name in names))
    pairs = arrays_zip(lit(names).cast("array<string>"), values.cast("array<string>"))
    return companies.select("ticker", inline(pairs)).toDF(
        "ticker", "attribute", "attribute_value"
    )


def find_lists_with_late_pages(
    new_pages: DataFrame, merged_pages: DataFrame
) -> DataFrame:
    """Return the names of lists with a new page downloaded before an already merged one."""
    first_new = new_pages.groupBy("list_name").agg(
        expr(f"min({_DOWNLOAD_ORDER}) AS first_new")
    )
    last_merged = merged_pages.groupBy("list_name").agg(
        expr(f"max({_DOWNLOAD_ORDER}) AS last_merged")
    )
    return (
        first_new.join(last_merged, "list_name")
        .filter("first_new < last_merged")
        .select("list_name")
    )


def build_membership_intervals(
    valid_pages: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 intervals per list, ticker and sector; open ones have a null ``valid_to``.

    If ``history`` is given, it is updated incrementally, and all pages must be newer than those it
    covers. Each appearance emits +1 on its own page and -1 on the list's next page. These sum to
    zero within an interval, leaving only the start and end events to be paired.
    """
    if history is None:
        history = create_empty_df(valid_pages.sparkSession, CONSTITUENT_HISTORY)
    open_intervals = history.filter("valid_to IS NULL")
    pages = with_position(valid_pages, ["list_name"], ["fetched_at", "page_id"])
    changes = (
        pages.selectExpr(
            "list_name", "position", "posexplode(members) AS (place, member)"
        )
        .groupBy("list_name", "position", "member.ticker")
        .agg(expr("min_by(member.gics_sector, place) AS gics_sector"))
        .selectExpr(
            *_MEMBERSHIP_KEY,
            "stack(2, position, 1, position + 1, -1) AS (position, step)",
        )
        .union(
            open_intervals.selectExpr(*_MEMBERSHIP_KEY, "1 AS position", "-1 AS step")
        )
        .groupBy(*_MEMBERSHIP_KEY, "position")
        .agg(expr("sum(step) AS step"))
        .filter("step != 0")
    )
    events = (
        changes.join(pages, ["list_name", "position"])
        .select(*_MEMBERSHIP_KEY, "position", "step", "page_id", "fetched_at")
        .union(
            open_intervals.selectExpr(
                *_MEMBERSHIP_KEY, "0", "1", "from_page_id", "valid_from"
            )
        )
    )
    membership_window = f"PARTITION BY {', '.join(_MEMBERSHIP_KEY)} ORDER BY position"
    intervals = events.selectExpr(
        "*",
        "page_id AS from_page_id",
        "fetched_at AS valid_from",
        f"lead(fetched_at) OVER ({membership_window}) AS valid_to",
        f"lead(page_id) OVER ({membership_window}) AS to_page_id",
    )
    closed_intervals = history.filter("valid_to IS NOT NULL")
    return closed_intervals.union(intervals.filter("step = 1").select(*history.columns))


def compute_point_in_time_list_returns(
    intervals: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute each list's daily equal-weight return using membership as of the start of the day."""
    members = checkpoint(
        intervals.select(
            "ticker",
            "list_name",
            utc_date("valid_from").alias("joined"),
            utc_date("valid_to").alias("left"),
        )
    )
    with_counts = with_group_aggregate(
        members, ["ticker"], "spells", F.sum, lit(1), "list_name"
    )
    salt = pmod(
        xxhash64("list_name", "joined"), ceil(col("spells") / _INTERVALS_PER_TASK)
    )
    member_returns = salted_join(
        with_counts, get_non_null_returns(returns), ["ticker"], "inner", spread_by=salt
    )
    return (
        member_returns.filter("date > joined AND (left IS NULL OR date <= left)")
        .groupBy("list_name", "date")
        .agg(expr("count(*) AS member_count"), expr("avg(daily_return) AS mean_return"))
    )


def build_ticker_lineage(valid_pages: DataFrame) -> DataFrame:
    """Group tickers that ever shared a company code, directly or transitively, into families."""
    ticker_codes = checkpoint(
        valid_pages.selectExpr("fetched_at", "inline(members)")
        .groupBy("ticker", "company_code")
        .agg(
            expr("min(fetched_at) AS first_seen"), expr("max(fetched_at) AS last_seen")
        )
    )
    # Link each ticker to its code's minimum ticker to connect them without generating all pairs.
    with_code = ticker_codes.filter("company_code IS NOT NULL")
    edges = with_group_aggregate(
        with_code, ["company_code"], "least", F.min, "ticker", spread_by="ticker"
    )
    seen_ranges = ticker_codes.groupBy("ticker").agg(
        expr("min(first_seen) AS first_seen"), expr("max(last_seen) AS last_seen")
    )
    families = with_component(
        seen_ranges, edges.select("ticker", "least"), "family", "family_size"
    )
    return families.select("ticker", "family", "family_size", "first_seen", "last_seen")
