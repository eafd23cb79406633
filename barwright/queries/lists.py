"""Queries for current and historical constituents from downloaded member lists."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.functions.times import timestamp_literal
from barwright.operators import companies, constituents
from barwright.plans.loads import load_company_attributes
from barwright.plans.maintenance import merge_constituent_history
from barwright.queries.common import RUN_TIME, create_store, read_returns
from barwright.sources.inputs import read_input, read_pages
from barwright.sources.scratch import checkpoint


def _read_valid_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tables = constituents.parse_successful_pages(read_pages(spark, data_dir))
    return constituents.get_valid_pages(
        constituents.extract_member_lists(tables, columns)
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of each page's first table, with headers and normalized column names."""
    return constituents.extract_table_cells(read_pages(spark, data_dir))


def company_attributes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Store all page columns, including unrecognized ones, and return them unpivoted by ticker."""
    store = create_store(spark, data_dir)
    pages = read_pages(spark, data_dir)
    return constituents.unpivot_attributes(
        load_company_attributes(store, pages, run_time).rows
    )


def ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that reloading the company table would add, remove or change."""
    current_companies = constituents.get_current_companies(
        _read_valid_pages(spark, data_dir, "security", "gics_sector")
    )
    return companies.detect_ticker_changes(
        read_input(spark, data_dir, "tickers"), current_companies
    )


def constituent_history(
    spark: SparkSession,
    data_dir: str,
    initial_cutoff: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's list membership and sector.

    The initial load uses pages fetched before ``initial_cutoff``; later pages are then merged in.
    """
    store = create_store(spark, data_dir)
    pages = read_pages(spark, data_dir)
    merge_constituent_history(
        store, pages.filter(col("fetched_at") < timestamp_literal(initial_cutoff))
    )
    return merge_constituent_history(store, pages).rows.drop("to_page_id")


def point_in_time_list_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's daily return from point-in-time members to avoid survivorship bias."""
    pages = checkpoint(_read_valid_pages(spark, data_dir, "gics_sector"))
    intervals = constituents.build_membership_intervals(pages)
    return constituents.compute_point_in_time_list_returns(
        intervals, read_returns(spark, data_dir)
    )


def ticker_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers by company across renames, share classes and company code changes."""
    return constituents.build_ticker_lineage(
        _read_valid_pages(spark, data_dir, "company_code")
    )
