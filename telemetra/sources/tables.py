"""Batch access to the stored tables.

Every table is read with its declared schema from ``<root>/<name>.parquet``
(a file or a directory of files).  Column pruning and filter pushdown reach the
Parquet scan because nothing here materialises the data.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from telemetra import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema, never an inferred one.

    Reading a table also applies the session settings the jobs rely on.
    """
    from telemetra.runtime import apply_job_conf

    apply_job_conf(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def register_table(spark: SparkSession, root: str, name: str, view: str | None = None) -> DataFrame:
    """Read a stored table and register it as a temporary view for ``spark.sql``."""
    df = read_table(spark, root, name)
    df.createOrReplaceTempView(view or name)
    return df


def table_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """File name and length of every data file of the given tables; contents are not read."""
    paths = [table_path(root, n) for n in names]
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length")
    )


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a location that must not exist yet, and read it back.

    Refusing to overwrite guarantees a job never replaces the table it reads;
    reading the written files back cuts the lineage, so later steps and retries
    start from stored data instead of recomputing the job.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder that may not exist yet: no rows then, but any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_widened_raw(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw-table files of the old four-column and the thirteen-column layout as one table.

    The declared wide schema is applied to every file: columns a file lacks
    read as null, so old rows gain null envelope columns and wide rows are
    unchanged.
    """
    from telemetra import schemas as _schemas

    wide = spark.read.schema(_schemas.RAW_ARCHIVE).parquet(*paths)
    return wide.select(*[f.name for f in _schemas.RAW_ARCHIVE.fields if f.name != "ts"], "ts")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC, one connection per partition.

    ``partitions`` caps concurrent connections by coalescing before the write.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("append").jdbc(url, table, properties=properties or {})


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower: int, upper: int, partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Read a database table over JDBC in ``partitions`` parallel range queries.

    ``partition_column`` must be numeric (or a date or timestamp); ``lower`` and
    ``upper`` only set the stride of the ranges, no row is filtered out.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
