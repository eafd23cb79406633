"""Landing zone for CSV, JSON and Parquet feed files, with one directory per format and delivery."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullif, unix_micros

from barwright import schemas
from barwright.sources.files import FileSystemClient

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}

# Reader and writer options that let text round-trip unchanged in each format.
FORMAT_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}

_MALFORMED_EXPR = f"""
    if(malformed IS NULL, NULL, CAST(struct(_metadata.file_path, malformed) AS {schemas.MALFORMED}))
"""


def write_deliveries(df: DataFrame, root: str, file_format: str) -> None:
    """Write feed rows to ``root/FORMAT/delivery=MICROSECONDS``, partitioned by ``received_at``."""
    deliveries_df = df.withColumn("delivery", unix_micros("received_at"))
    writer = deliveries_df.write.format(file_format).options(
        **FORMAT_OPTIONS[file_format]
    )
    writer.partitionBy("delivery").mode("append").save(f"{root}/{file_format}")


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def read_landing_zone(
    spark: SparkSession, root: str, schema: str = schemas.DAILY_FEED
) -> DataFrame:
    """Read all deliveries under ``root`` into one DataFrame, adding a ``file_format`` column.

    Rows are not validated. Empty strings become null because CSV cannot distinguish the two. For a
    record that cannot be parsed, ``malformed`` holds the source ``file`` and raw ``text``.
    """
    dir_names = FileSystemClient(spark, root).names(root)
    if FORMAT_OPTIONS.keys().isdisjoint(dir_names):
        raise FileNotFoundError(
            f"{root} holds none of the folders {list(FORMAT_OPTIONS)}"
        )
    batches = [
        spark.read.format(file_format)
        .schema(f"{schema}, malformed string")
        .options(
            recursiveFileLookup="true", columnNameOfCorruptRecord="malformed", **options
        )
        .load(f"{root}/{file_format}")
        .withColumns(
            {"malformed": expr(_MALFORMED_EXPR), "file_format": lit(file_format)}
        )
        for file_format, options in FORMAT_OPTIONS.items()
        if file_format in dir_names
    ]
    df = union_batches(batches)
    empty_string = lit("")
    return df.withColumns(
        {
            name: nullif(name, empty_string)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
