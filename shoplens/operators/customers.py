"""What buyers and devices do over time: repeat purchases, order outcomes, profile
versions, device retention, the purchase funnel and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.text import DIGITS
from shoplens.operators.ingest import IMAGE_COORDINATES, classify_orders

PROFILE_FIELDS = ["login_name", "user_gender", "user_age", "user_level"]
PAID, CANCELLED = "1002", "1003"


def device_retention(launches: DataFrame) -> DataFrame:
    """Per first-seen day and later day: how many devices of that first day came back.

    A device collapses to the set of its days before the shuffle, so its number of
    launches does not matter."""
    days = launches.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    seen = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("log_date"))
    counts = seen.groupBy("cohort_day", "log_date").agg(F.count("*").alias("devices"))
    size = F.max(F.when(F.col("log_date") == F.col("cohort_day"), F.col("devices"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_day", "log_date", "cohort_size", "devices", (F.col("devices") / F.col("cohort_size")).alias("retention"))


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Buyers with orders on two or more days of a week (from Monday), and their share of
    all revenue of the week.  Orders without a buyer count in the week's revenue alone."""
    week = F.date_trunc("week", "create_date").cast("date").alias("week_start")
    days = orders.groupBy(week, "user_id", "create_date").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    buyers = days.groupBy("week_start", "user_id").agg(
        F.count("*").alias("order_days"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    weeks = days.groupBy("week_start").agg(F.sum("revenue").alias("total"))
    share = F.when(F.col("total") != 0, F.col("revenue").cast("double") / F.col("total").cast("double"))
    return buyers.where("order_days > 1 AND user_id <> ''").join(weeks, "week_start").select(
        "week_start", "user_id", "order_days", "orders", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        share.alias("revenue_share"))


def order_outcomes(images: DataFrame) -> DataFrame:
    """Revenue per creation day, split by what the latest change left of each order.

    ``images`` has all inserts, updates and deletes of orders.  The amount and day are those of
    the first valid insert; both ends of an order's history come from one aggregation by id."""
    states = classify_orders(images)
    order = F.when(F.col("reason").isNull() & (F.col("event_type") == "INSERT"),
                   F.struct(*IMAGE_COORDINATES, "create_date", "total_amount"))
    last = F.max(F.struct(*IMAGE_COORDINATES, "event_type", "order_status")).alias("last")
    ends = states.groupBy("id").agg(F.min(order).alias("order"), last).where("order IS NOT NULL")
    outcome = (F.when(F.col("last.event_type") == "DELETE", "deleted")
               .when(F.col("last.order_status") == PAID, "paid")
               .when(F.col("last.order_status") == CANCELLED, "cancelled").otherwise("open"))

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias(name)

    rows = ends.select("order.create_date", "order.total_amount", outcome.alias("outcome"))
    return rows.groupBy("create_date").agg(total(F.col("total_amount"), "gross"), *[
        total(F.when(F.col("outcome") == name, F.col("total_amount")), name)
        for name in ("paid", "cancelled", "deleted", "open")])


def buyer_history(images: DataFrame) -> DataFrame:
    """Every version of each buyer's profile and the time it was valid.

    Copies of an image follow it directly in log order and change nothing, so they need no
    removal of their own."""
    number = [F.when(F.col("image")[f].rlike(DIGITS), F.col("image")[f].try_cast("int")).alias(f)
              for f in ("user_age", "user_level")]
    read = images.select(F.col("image")["user_id"].alias("user_id"), *IMAGE_COORDINATES, "exec_ts",
                         F.col("image")["login_name"].alias("login_name"),
                         F.col("image")["user_gender"].alias("user_gender"), *number).where("user_id <> ''")
    history = Window.partitionBy("user_id").orderBy(*IMAGE_COORDINATES)
    profile = F.struct(*PROFILE_FIELDS)
    opens = read.withColumn("before", F.lag(profile).over(history)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(profile))
    return opens.select("user_id", F.row_number().over(history).alias("version"), *PROFILE_FIELDS,
                        F.col("exec_ts").alias("valid_from"), F.lead("exec_ts").over(history).alias("valid_to"))


def purchase_funnel(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, the accounts that clicked it, then put it in the cart, then ordered it.

    ``lines`` has (user_id, sku_id, ordered_ms).  Only the first click, the first cart action from
    then on and the last order of an account and product matter."""
    key = ["user_id", "sku_id"]
    acts = events.select(F.col("uid").alias("user_id"), F.col("itemid").alias("sku_id"), "evid", "ts")
    clicks = acts.where("evid = 'clickItem' AND user_id IS NOT NULL AND sku_id IS NOT NULL").groupBy(*key).agg(
        F.min("ts").alias("clicked_at"))
    carts = acts.where("evid = 'addCart'").join(clicks, key).where("ts >= clicked_at").groupBy(*key).agg(
        F.min("ts").alias("carted_at"))
    bought = lines.groupBy(*key).agg(F.max("ordered_ms").alias("bought_at"))
    return clicks.join(carts, key, "left").join(bought, key, "left").groupBy("sku_id").agg(
        F.count("*").alias("clicked"), F.count("carted_at").alias("carted"),
        F.count_if(F.col("bought_at") >= F.col("carted_at")).alias("bought"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much oftener than by chance they do."""
    held = lines.select("order_id", "sku_id").where("order_id IS NOT NULL AND sku_id IS NOT NULL").distinct()
    uses = held.groupBy("sku_id").agg(F.count("*").alias("uses"))
    n = held.select(F.count_distinct("order_id")).scalar()
    pairs = (held.withColumnRenamed("sku_id", "sku_a").join(held.withColumnRenamed("sku_id", "sku_b"), "order_id")
             .where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders")))
    a, b = (uses.select(F.col("sku_id").alias(f"sku_{x}"), F.col("uses").alias(f"uses_{x}")) for x in "ab")
    lift = F.col("orders").cast("double") * n / (F.col("uses_a").cast("double") * F.col("uses_b"))
    return pairs.join(a, "sku_a").join(b, "sku_b").select("sku_a", "sku_b", "orders", lift.alias("lift"))
