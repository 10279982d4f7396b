"""Read and write finmart tables as Parquet with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from finmart.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


# Storage partitioning of tables finmart writes: staging by feed, so readers
# of some feeds (the ledgers, the dimensions) prune the others at the scan.
PARTITIONING: dict[str, tuple[str, ...]] = {"raw_eventos": ("endpoint",)}


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of table ``name``,
    columns in schema order whether or not the files are partitioned."""
    if name not in TABLES:
        return spark.read.parquet(path)
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return read_path(spark, table_path(root, name), name)


def write_table(df: DataFrame, root: str, name: str,
                partition_by: tuple[str, ...] | None = None) -> str:
    """Write table ``name`` under ``root`` (a new location; an existing one is
    an error), partitioned as ``PARTITIONING`` says unless told otherwise;
    returns its path."""
    path = table_path(root, name)
    writer = df.write.mode("errorifexists")
    if partition_by is None:
        partition_by = PARTITIONING.get(name, ())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of table ``name``."""
    return spark.createDataFrame([], TABLES[name])


def mark_committed(spark: SparkSession, run: str) -> None:
    """Write the marker that publishes a run folder once all its tables are
    written and checked; readers take only committed runs."""
    spark.createDataFrame([(run,)], "run string").write.mode("errorifexists").parquet(
        os.path.join(run, "_committed"))
