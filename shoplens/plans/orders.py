"""Jobs over the change log: capture, order decoding, revenue and sale detail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cdc, ingest, revenue, sales
from shoplens.sources.tables import read_table

DEFAULT_REPORT_DATE = dt.date(2024, 5, 8)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_log")


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cdc_rules")


# --- capture -----------------------------------------------------------------------

def cdc_row_entries(spark: SparkSession, folder: str,
                    subscription: str = cdc.DEFAULT_SUBSCRIPTION) -> DataFrame:
    return cdc.row_entries(_log(spark, folder), subscription)


def cdc_rule_expansion(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.rule_expansion(_rules(spark, folder))


def cdc_monitored_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.monitored_changes(cdc_row_entries(spark, folder), cdc_rule_expansion(spark, folder))


def cdc_after_images(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.after_images(cdc_monitored_changes(spark, folder))


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.route(cdc_after_images(spark, folder), cdc_rule_expansion(spark, folder))


def cdc_latest_users(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.latest_users(_log(spark, folder))


def captured_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.captured_order_lines(_log(spark, folder))


# --- orders and revenue ------------------------------------------------------------

def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.decode_orders(ingest.order_insert_images(_log(spark, folder)))


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.order_rejects(ingest.order_insert_images(_log(spark, folder)))


def order_table(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    """The keyed order table (one row per id), computed from the whole log."""
    return ingest.order_table(ingest_orders(spark, folder), fields)


def gmv_total(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.gmv_total(order_table(spark, folder, ["create_date", "total_amount"]))


def gmv_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.gmv_hourly(order_table(spark, folder, ["create_date", "create_hour", "total_amount"]))


def sales_by_region(spark: SparkSession, folder: str, day=None) -> DataFrame:
    orders = order_table(spark, folder, ["create_date", "province_id", "total_amount"])
    return revenue.sales_by_region(orders, read_table(spark, folder, "province"), day)


# --- sale detail -------------------------------------------------------------------

def sale_detail(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    orders = ingest.order_table(ingest.decode_orders(ingest.order_insert_images(log)))
    return sales.sale_detail(cdc.captured_order_lines(log), orders, cdc.latest_users(log))


def sale_search(spark: SparkSession, folder: str, day=DEFAULT_REPORT_DATE, keyword: str = "") -> DataFrame:
    return sales.search(sale_detail(spark, folder), day, keyword)


def sale_search_substring(spark: SparkSession, folder: str, day=DEFAULT_REPORT_DATE,
                          keyword: str = "") -> DataFrame:
    return sales.search_substring(sale_detail(spark, folder), day, keyword)


def sale_page(spark: SparkSession, folder: str, day=DEFAULT_REPORT_DATE, keyword: str = "",
              offset: int = 0, size: int = 20) -> DataFrame:
    return sales.page(sale_search(spark, folder, day, keyword), offset, size)


def sale_age_bands(spark: SparkSession, folder: str, day=DEFAULT_REPORT_DATE, keyword: str = "") -> DataFrame:
    return sales.age_bands(sale_search(spark, folder, day, keyword))


def sale_gender_split(spark: SparkSession, folder: str, day=DEFAULT_REPORT_DATE,
                      keyword: str = "") -> DataFrame:
    return sales.gender_split(sale_search(spark, folder, day, keyword))


def user_sku_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.user_sku_summary(sale_detail(spark, folder))
