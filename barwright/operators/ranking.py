"""Exact ranks and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from barwright.functions import ColumnOrName
from barwright.sources.scratch import checkpoint


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``row_number`` would sort a whole group in one task. Instead, rows are range-partitioned,
    sorted and numbered within each partition, then offset by the group's row count in earlier
    partitions. The checkpoint pins the sampled partition bounds, so the counts and the rows stay
    consistent even if tasks are retried. Sampling scans the input an extra time, so checkpoint
    the input first if it is expensive to compute.
    """
    sort_keys = [*group_cols, *order_cols]
    numbered = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Wrap the group columns in a struct to make the join null-safe.
    numbered = numbered.withColumn("_group", struct(*group_cols))
    partition_stats = numbered.groupBy("_group", "_part").agg(
        expr("min(_serial) AS first_serial"), expr("count(*) AS size")
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "_part",
        "sum(size) OVER (PARTITION BY _group ORDER BY _part) - size - first_serial + 1 AS _shift",
        "sum(size) OVER (PARTITION BY _group) AS group_size",
    )
    return numbered.join(offsets, ["_group", "_part"]).select(
        *df.columns, expr("_serial + _shift AS position"), "group_size"
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` and non-null count without holding values in memory."""
    ranked = with_position(
        df.select(*group_cols, value_col).dropna(subset=[value_col]),
        group_cols,
        [value_col],
    )
    median_rows = ranked.filter("2 * position BETWEEN group_size AND group_size + 2")
    return median_rows.groupBy(*group_cols, "group_size").agg(
        avg(value_col).alias("median")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``position``.

    Spark applies the per-group limit within each partition before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(f"position <= {n}")
