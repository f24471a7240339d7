"""Reading the corpus tables, and storing intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.runtime import new_work_dir, ship_package

# Largest size, as stored, of a table that is sent to every executor; in memory it takes several times that.
SMALL_BYTES = 16 << 20


def read_corpus(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """The named columns of ``<root>/<name>.parquet``; workers can import this package afterwards."""
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and go on from the written rows.

    A lost executor then costs a reread of files, not another run of what made them, and
    every later branch sees the same rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
