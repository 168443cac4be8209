"""Order revenue: gross amounts per day and hour, and per province."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _gmv() -> list:
    return [F.sum("total_amount").cast("decimal(28,2)").alias("gmv"),
            F.count(F.lit(1)).alias("orders")]


def gmv_total(orders: DataFrame) -> DataFrame:
    """Exact decimal revenue and order count per UTC creation day, any status."""
    return orders.groupBy("create_date").agg(*_gmv())


def gmv_hourly(orders: DataFrame) -> DataFrame:
    """The same per UTC creation day and two-digit hour."""
    return orders.groupBy("create_date", "create_hour").agg(*_gmv())


def sales_by_region(orders: DataFrame, province: DataFrame, day=None) -> DataFrame:
    """Orders and revenue per province id (text), with the province's name.

    Orders are aggregated first (partial aggregation map-side), so the name lookup
    joins one row per province id."""
    if day is not None:
        orders = orders.where(F.col("create_date") == F.lit(day).cast("date"))
    per_id = orders.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    names = province.select("province_id", "name")
    return per_id.join(names, "province_id", "left").select("province_id", "name", "orders", "revenue")


def amount_summaries(orders: DataFrame, k: int = 800) -> DataFrame:
    """(create_date, province_id, orders, summary): one mergeable KLL sketch of order amounts per day and
    province.  ``k`` = 800 keeps ranks within about half a percent."""
    return orders.groupBy("create_date", "province_id").agg(
        F.count("*").alias("orders"), F.call_function("kll_sketch_agg_double", F.col("total_amount").cast("double"), F.lit(k)).alias("summary"))


def amount_quantiles(summaries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of order amounts, by day and province and, with a null day, by
    province over all its days, from the stored summaries alone."""
    overall = summaries.groupBy("province_id").agg(
        F.sum("orders").alias("orders"), F.call_function("kll_merge_agg_double", "summary").alias("summary"))
    return summaries.unionByName(overall, allowMissingColumns=True).select("create_date", "province_id", "orders", *[
        F.call_function("kll_sketch_get_quantile_double", "summary", F.lit(q)).alias(name)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])
