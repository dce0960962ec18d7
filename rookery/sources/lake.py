"""Reading and writing lake layers and reports.

Layers are Parquet folders, optionally partitioned; reports replace the
previous version of themselves.  Reading a written table back also cuts the
lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

REPORT_FORMAT = "parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                spread_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet layer, partitioned by ``partition_by`` if given.

    Rows are range-partitioned on the partition columns and then on
    ``spread_by`` (a high-cardinality column such as the game id), so a
    large partition folder is written by several tasks while each task
    writes only a few folders.
    """
    out = df
    if partition_by:
        out = df.repartitionByRange(*partition_by, *spread_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = REPORT_FORMAT) -> None:
    """Replace the report at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)
