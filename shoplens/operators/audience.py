"""How many devices two days, topics or channels share, from one small sketch of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_ENTRIES = 14  # 16,384 entries: estimates within about 1 % of the devices that either segment reached


def segment_summaries(launches: DataFrame) -> DataFrame:
    """(kind, segment, summary): a theta sketch of the devices of every day, topic and channel."""
    names = {"day": F.col("log_date").cast("string"), "topic": F.col("topic"), "channel": F.col("ch")}
    segments = F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("segment")) for kind, name in names.items()])
    return launches.select("mid", F.inline(segments)).where("segment IS NOT NULL").groupBy("kind", "segment").agg(
        F.call_function("theta_sketch_agg", "mid", F.lit(LG_ENTRIES)).alias("summary"))


def overlaps(summaries: DataFrame) -> DataFrame:
    """(kind, segment_a, segment_b, both_est, either_est) for each two segments of a kind."""
    a = summaries.select("kind", F.col("segment").alias("segment_a"), F.col("summary").alias("a"))
    b = summaries.select("kind", F.col("segment").alias("segment_b"), F.col("summary").alias("b"))

    def estimate(merge: str, *size) -> Column:
        return F.call_function("theta_sketch_estimate", F.call_function(merge, "a", "b", *size)).cast("double")

    return a.join(b, "kind").where("segment_a < segment_b").select(
        "kind", "segment_a", "segment_b", estimate("theta_intersection").alias("both_est"),
        estimate("theta_union", F.lit(LG_ENTRIES)).alias("either_est"))
