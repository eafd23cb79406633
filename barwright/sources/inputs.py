"""Readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barwright import schemas


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, declared: bool = True
) -> DataFrame:
    """Read an input table with its declared schema, or infer one if ``declared`` is false."""
    reader = (
        spark.read.schema(schemas.INPUT_SCHEMAS[table_name]) if declared else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the constituent pages.

    Pages compress well but are slow to parse, so a small scan is repartitioned across all cores.
    """
    pages_df = read_input(spark, data_dir, "constituent_pages")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        pages_df
        if pages_df.rdd.getNumPartitions() >= num_cores
        else pages_df.repartition(num_cores)
    )
