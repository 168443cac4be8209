"""Intermediate tables in the shared checkpoint folder.

A stored table cuts the lineage: what reads it does not repeat the work behind it, and a
lost executor costs only the tasks it was running.  The shuffle files of that work are freed at
once, instead of filling the executors' disks until the job ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import scratch_path


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
