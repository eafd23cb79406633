"""Joins and aggregations that prevent skewed keys from causing straggler tasks."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from barwright.functions import ColumnOrName
from barwright.sources.scratch import checkpoint, checkpoint_with_count

# Number of buckets that a skewed key is split into.
NUM_SALT_BUCKETS = 1_024

# Maximum number of rows to broadcast, assuming narrow rows.
MAX_BROADCAST_ROWS = 1_000_000

# SQL to merge a partition-local aggregate with that of preceding partitions (underscore prefix).
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + _{0}, {0}, _{0})",
    "max": "greatest({0}, _{0})",
    "min": "least({0}, _{0})",
}


def salt(*columns: ColumnOrName) -> Column:
    """Return a salt below ``NUM_SALT_BUCKETS``. It is deterministic, so task retries are safe."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS))


def with_group_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    spread_by: str,
) -> DataFrame:
    """Add the group's ``agg_func(value)`` to each row, salting to split groups across tasks.

    ``agg_func`` must be ``min``, ``max`` or ``sum``. The salt is derived from ``spread_by``, which
    should vary within a group. Group columns must not be null.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    partial_aggs = salted.groupBy(*group_cols, "_salt").agg(
        agg_func(value).alias(output_col)
    )
    group_aggs = partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*group_cols))
    )
    return salted.join(group_aggs, [*group_cols, "_salt"]).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Perform an inner or left join, salting the join key with a hash of ``spread_by``.

    Each ``lookup`` row is replicated only for the salt values that occur for its key in ``df``.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    replicated_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: ColumnOrName,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join ``lookup`` if it has at most ``max_rows``, else use :func:`salted_join`."""
    checkpointed, row_count = checkpoint_with_count(lookup)
    if row_count <= max_rows:
        return df.join(broadcast(checkpointed), list(on), how)
    return salted_join(df, checkpointed, on, how, spread_by)


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over all rows up to and including the current row."""

    function: Literal["sum", "max", "min"]
    value: str


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add running aggregates per group, ordered by ``time_col`` (descending if ``backwards``).

    Rows are range-partitioned by group and time, so a large group spans several partitions. These
    are aggregated in parallel, and each is then merged with the aggregates of the preceding ones.
    The checkpoint fixes the sampled range boundaries. Group columns must not be null.
    """
    key_cols = [*group_cols, "_run"]
    partitioned = df.repartitionByRange(*group_cols, time_col)
    checkpointed = checkpoint(partitioned.withColumn("_run", spark_partition_id()))
    local_aggs = checkpointed.withColumns(
        _build_window_columns(
            aggregates, key_cols, time_col, backwards, up_to="CURRENT ROW"
        )
    )

    partition_aggs = [
        expr(f"{function}({value}) AS _{name}")
        for name, (function, value) in aggregates.items()
    ]
    prefix_specs = {
        f"_{name}": RunningAggregate(spec.function, f"_{name}")
        for name, spec in aggregates.items()
    }
    prefix_specs["_follows"] = RunningAggregate("min", "_run")
    prefix_cols = _build_window_columns(
        prefix_specs, group_cols, "_run", backwards, up_to="1 PRECEDING"
    )
    # Only a group that crosses a range boundary has a prefix, so there is at most one per partition.
    prefixes = (
        checkpointed.groupBy(*key_cols)
        .agg(*partition_aggs)
        .withColumns(prefix_cols)
        .filter("_follows IS NOT NULL")
    )

    merged_cols = {
        name: expr(_MERGE_TEMPLATES[spec.function].format(name))
        for name, spec in aggregates.items()
    }
    joined = local_aggs.join(broadcast(prefixes), key_cols, "left")
    return joined.withColumns(merged_cols).select(*df.columns, *aggregates)


def _build_window_columns(
    aggregates: Mapping[str, RunningAggregate],
    partition_cols: Sequence[str],
    order_col: str,
    backwards: bool,
    up_to: str,
) -> dict[str, Column]:
    window = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} {'DESC' if backwards else 'ASC'} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {up_to}"
    )
    return {
        name: expr(f"{function}({value}) OVER ({window})")
        for name, (function, value) in aggregates.items()
    }


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if it has at most ``max_rows`` rows."""
    checkpointed, row_count = checkpoint_with_count(lookup)
    return broadcast(checkpointed) if row_count <= max_rows else checkpointed
