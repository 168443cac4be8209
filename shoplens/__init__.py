"""shoplens: real-time shop analytics on Spark.

Launch logs, behaviour events and the shop database's change log become daily and
hourly active devices, rolling unique devices, order revenue, coupon-abuse alerts,
dashboard reports and a searchable sale-detail table.  Every job is a DataFrame
plan; batch backfills and Structured Streaming jobs share the same expressions.

Layout
------
functions/  column expressions (JSON typing, UTC calendar fields, decimal text)
sources/    table readers with declared schemas, topic sources, keyed sinks
operators/  DataFrame -> DataFrame building blocks (ingest, activity, alerts, ...)
plans/      whole jobs over a folder of input tables, one function per report
streaming/  the long-running jobs: first launches, alerts, revenue, rolling uniques
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
