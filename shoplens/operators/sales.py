"""Sale detail: order lines widened with their order's day and buyer, keyword
search over product names, paging and demographic breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                "user_level", "sku_price", "sku_name", "sku_tm_id", "sku_num", "dt"]
# White space in any script (Java's Unicode-aware \s), for splitting names and keywords.
WHITESPACE = r"(?U)\s+"


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Lines of stored orders with the order's day and buyer; a line whose buyer
    has no profile keeps null attributes.  Both joins are equi-joins on keys that
    grow with the data; adaptive execution picks broadcast or sort-merge by the
    measured sizes and splits a skewed buyer's partition."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", F.col("create_date").alias("dt"))
    u = users.select("user_id", "user_gender", "user_age", "user_level")
    return lines.join(o, "order_id").join(u, "user_id", "left").select(*SALE_COLUMNS)


def as_ordered(lines: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Sale lines with the buyer's profile as it was when the order was made.

    Of the versions that were valid by then, the one of greatest number counts.  ``history`` becomes
    intervals of time in which one version holds, so an order meets one row of it at most, and a
    busy buyer's orders can be spread over tasks."""
    by_time = Window.partitionBy("user_id").orderBy("valid_from", "version")
    profile = F.max(F.struct("version", "user_gender", "user_age", "user_level")).over(by_time)
    held = history.select(F.col("user_id").alias("buyer"), profile.alias("profile"), F.col("valid_from").alias("since"),
                          F.lead("valid_from").over(by_time).alias("until"))
    made = F.to_timestamp(F.concat("create_time", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX")
    o = orders.select(F.col("id").alias("order_id"), "user_id", F.col("create_date").alias("dt"), made.alias("made"))
    then = (F.col("user_id") == F.col("buyer")) & (F.col("made") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("made") < F.col("until")))
    known = o.join(held, then, "left").select("order_id", "user_id", "dt", "profile.*")
    return lines.join(known, "order_id").select(*SALE_COLUMNS)


def keyword_terms(keyword: str | None) -> list[str]:
    """Keyword split on white space, empty parts dropped (matching lower-cases)."""
    import re
    return [t for t in re.split(r"\s+", keyword or "") if t]


def _terms_column(keyword: str | None) -> Column:
    terms = sorted(set(keyword_terms(keyword)))
    return F.array_distinct(F.array(*[F.lower(F.lit(t)) for t in terms])) if terms else None


def _day(sales: DataFrame, day) -> DataFrame:
    return sales.where(F.col("dt") == F.lit(day).cast("date"))


def search(sales: DataFrame, day, keyword: str | None = None) -> DataFrame:
    """Rows of day ``day`` whose product name has every keyword term as a whole
    white-space-separated word, ignoring case."""
    rows = _day(sales, day)
    terms = _terms_column(keyword)
    if terms is None:
        return rows
    tokens = F.split(F.lower(F.col("sku_name")), WHITESPACE)
    return rows.where(F.coalesce(F.forall(terms, lambda t: F.array_contains(tokens, t)), F.lit(False)))


def search_substring(sales: DataFrame, day, keyword: str | None = None) -> DataFrame:
    """As ``search``, but a term may occur anywhere in the name (for names written
    without spaces)."""
    rows = _day(sales, day)
    terms = _terms_column(keyword)
    if terms is None:
        return rows
    name = F.lower(F.col("sku_name"))
    return rows.where(F.coalesce(F.forall(terms, lambda t: F.contains(name, t)), F.lit(False)))


def page(matches: DataFrame, offset: int = 0, size: int = 20) -> DataFrame:
    """Rows offset+1 .. offset+size of the matches ordered by order_detail_id, with
    the total number of matches.  The page is a top-k (no global sort); the total
    is a scalar subquery."""
    if offset < 0 or not 5 <= size <= 100:
        raise ValueError("offset must be >= 0 and size between 5 and 100")
    total = matches.select(F.count(F.lit(1))).scalar()
    rows = matches.orderBy("order_detail_id").offset(offset).limit(size) if offset else \
        matches.orderBy("order_detail_id").limit(size)
    return rows.withColumn("total", total)


def _share(counts: DataFrame, key: str) -> DataFrame:
    total = counts.select(F.sum("matches")).scalar()
    return counts.select(key, "matches", (F.col("matches") / total).cast("double").alias("share"))


def age_bands(matches: DataFrame) -> DataFrame:
    """Matches and share per buyer age band: <20, 20-30, >30, unknown."""
    age = F.col("user_age")
    band = (F.when(age.isNull(), "unknown").when(age < 20, "<20")
            .when(age <= 30, "20-30").otherwise(">30"))
    counts = matches.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("matches"))
    return _share(counts, "band")


def gender_split(matches: DataFrame) -> DataFrame:
    """Matches and share per buyer gender as stored (null is its own group)."""
    counts = matches.groupBy("user_gender").agg(F.count(F.lit(1)).alias("matches"))
    return _share(counts, "user_gender")


def user_sku_summary(sales: DataFrame) -> DataFrame:
    """Units, distinct orders and amount per (dt, user_id, sku_id)."""
    amount = F.when(F.col("sku_price").isNotNull() & F.col("sku_num").isNotNull(),
                    F.col("sku_price") * F.col("sku_num"))
    return sales.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").cast("bigint").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(amount).cast("decimal(38,2)").alias("order_amount"))
