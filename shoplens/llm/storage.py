"""How rows are dealt to tasks that work on them in Python."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over all shuffle partitions.  Adaptive execution would merge these while
    they are small in bytes, however long Python works on each."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
