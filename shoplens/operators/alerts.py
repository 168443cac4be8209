"""Coupon-abuse alerts over sliding event-time windows.

Windows are [start, start + size) in epoch ms with ``start`` a multiple of the
slide, so an event lies in ``size / slide`` windows (60 for 5 minutes by 5 s).
Instead of copying every event into each of its windows, events are first reduced
to one row per (device, slide-sized pane); a window is then the merge of its
panes.  For alerts, a first pass over the small coupon/click subset decides which
windows alert, and only those windows gather their full action lists.

A hot device is spread over its panes and windows, never gathered into one task;
map-side partial aggregation collapses its many events per pane before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.calendar import utc_date_of_ms, utc_minute_text_of_ms
from shoplens.sources.scratch import stored

WINDOW_MS = 5 * 60 * 1000
SLIDE_MS = 5 * 1000
DEFAULT_MIN_ACCOUNTS = 3

EVIDENCE_COLUMNS = ["mid", "window_start", "window_end", "uids", "item_ids", "events", "browsed"]
ALERT_COLUMNS = ["mid", "window_start", "window_end", "uids", "item_ids", "events", "ts"]
DOC_COLUMNS = ["doc_id", "mid", "uids", "item_ids", "events", "ts", "alert_date"]



def _is_coupon() -> Column:
    """Exactly "coupon" ("Coupon" and "coupon " are other actions)."""
    return F.col("evid").eqNullSafe("coupon")


def _is_click() -> Column:
    return F.col("evid").eqNullSafe("clickItem")


def _panes_per_window(window_ms: int, slide_ms: int) -> int:
    if window_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    return window_ms // slide_ms


def _with_pane(events: DataFrame, slide_ms: int) -> DataFrame:
    return events.withColumn("pane", F.floor(F.col("ts") / F.lit(slide_ms)))


def _pane_evidence(events: DataFrame, slide_ms: int) -> DataFrame:
    """One row per (mid, pane): coupon accounts and items (sets), the pane's
    actions in (ts, topic, part_no, msg_offset) order -- gathered as a set of
    (ts, coordinates, evid), so copies of a message collapse, then reduced to the
    action names -- and whether any action was a click."""
    action = F.struct("ts", "topic", "part_no", "msg_offset", "evid")
    ordered = F.array_sort(F.collect_set(F.when(F.col("evid").isNotNull(), action)))
    return _with_pane(events, slide_ms).groupBy("mid", "pane").agg(
        F.collect_set(F.when(_is_coupon(), F.col("uid"))).alias("uids"),
        F.collect_set(F.when(_is_coupon(), F.col("itemid"))).alias("item_ids"),
        F.transform(ordered, lambda a: a["evid"]).alias("actions"),
        F.bool_or(_is_click()).alias("browsed"),
    )


def _window_bounds(start: Column, window_ms: int, slide_ms: int) -> list[Column]:
    start_ms = start * F.lit(slide_ms)
    return [F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + F.lit(window_ms)).alias("window_end")]


def _block(column: str, n: int) -> Column:
    """The block of n consecutive panes that a pane, or a window's first pane, lies in."""
    return F.floor(F.col(column) / F.lit(n))


def _near_windows(events: DataFrame, blocks: DataFrame, n: int) -> DataFrame:
    """The events, with their pane, that windows starting in the (mid, block) ``blocks`` can hold:
    they lie in this block and the next."""
    near = blocks.select("mid", F.explode(F.array(F.col("block"), F.col("block") + 1)).alias("block")).distinct()
    return events.withColumn("block", _block("pane", n)).join(near, ["mid", "block"], "left_semi")


def _pane_groups(panes: DataFrame, n: int) -> DataFrame:
    """(mid, block, ps): all panes, in order, that windows starting in a block of n consecutive
    starts can hold.  They lie in this block and the next, so each pane goes to two groups of at
    most 2n panes of one device, whatever its volume."""
    own = _block("pane", n)
    keyed = panes.select("*", F.explode(F.array(own, own - 1)).alias("block"))
    return keyed.groupBy("mid", "block").agg(
        F.array_sort(F.collect_list(F.struct("pane", "uids", "item_ids", "actions", "browsed"))).alias("ps"))


def _panes_of_window(start: Column, n: int) -> Column:
    return F.filter("ps", lambda p: p["pane"].between(start, start + F.lit(n - 1)))


def _merged_panes(w: Column) -> list[Column]:
    """A window's evidence from its panes.  They are disjoint in time and in order, so their
    action lists need no more sorting."""
    return [F.array_sort(F.array_distinct(F.flatten(F.transform(w, lambda p: p["uids"])))).alias("uids"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(w, lambda p: p["item_ids"])))).alias("item_ids"),
            F.flatten(F.transform(w, lambda p: p["actions"])).alias("events"),
            F.exists(w, lambda p: p["browsed"]).alias("browsed")]


def coupon_evidence(events: DataFrame, window_ms: int = WINDOW_MS,
                    slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per device and window holding at least one event: coupon accounts and
    items, every action in (ts, coordinates) order, and whether an item was clicked.

    Neighbouring windows differ only where a pane enters or leaves, so evidence is merged
    once for each run of windows with the same panes, and then repeated for its windows."""
    n = _panes_per_window(window_ms, slide_ms)
    first = F.col("block") * F.lit(n)
    end = first + F.lit(n)
    changes = F.concat(F.array(first), F.transform("ps", lambda p: p["pane"] - F.lit(n - 1)),
                       F.transform("ps", lambda p: p["pane"] + F.lit(1)), F.array(end))
    groups = _pane_groups(_pane_evidence(events, slide_ms), n).select(
        "mid", "ps", F.array_sort(F.array_distinct(F.filter(changes, lambda c: c.between(first, end)))).alias("cuts"))
    runs = groups.select("mid", F.explode(F.transform(F.slice("cuts", 1, F.size("cuts") - 1), lambda c, i: F.struct(
        c.alias("start"), F.get("cuts", i + 1).alias("next"), _panes_of_window(c, n).alias("w")))).alias("x"))
    merged = runs.where(F.size("x.w") > 0).select("mid", "x.start", "x.next", *_merged_panes(F.col("x.w")))
    windows = merged.select("*", F.explode(F.sequence("start", F.col("next") - 1)).alias("at"))
    return windows.select("mid", *_window_bounds(F.col("at"), window_ms, slide_ms),
                          "uids", "item_ids", "events", "browsed")


def _run_marks(points: DataFrame, n: int) -> DataFrame:
    """+1/-1 marks of the window starts covered by the panes of each account, and of clicks
    (points without an account).

    A pane p lies in the windows starting at [p - n + 1, p]; taking each pane's
    range from just after the previous pane of the same account makes the ranges of
    one account disjoint, so summing marks counts accounts exactly."""
    prev = F.lag("pane").over(Window.partitionBy("mid", "account").orderBy("pane"))
    lo = F.greatest(F.col("pane") - F.lit(n - 1), F.coalesce(prev + 1, F.col("pane") - F.lit(n - 1)))
    ranges = points.select("mid", F.col("account").isNull().alias("click"), lo.alias("lo"), F.col("pane").alias("hi"))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def m(pos, d):
        return F.struct(pos.alias("pos"), F.when(F.col("click"), zero).otherwise(d).alias("accounts"),
                        F.when(F.col("click"), d).otherwise(zero).alias("clicks"))

    return ranges.select("mid", F.explode(F.array(m(F.col("lo"), one), m(F.col("hi") + 1, -one))).alias("x")
                         ).select("mid", "x.*")


def _deciding_events(events: DataFrame, min_accounts: int, window_ms: int, slide_ms: int) -> DataFrame:
    """The claims and clicks that can decide on an alert.  Most devices never have ``min_accounts``
    accounts within two blocks of panes, and no window there can alert."""
    n = _panes_per_window(window_ms, slide_ms)
    ev = _with_pane(events, slide_ms).select("mid", "uid", "evid", "ts", "pane")
    own = _block("pane", n)
    busy = (ev.where(_is_coupon() & F.col("uid").isNotNull())
            .select("mid", "uid", F.explode(F.array(own, own - 1)).alias("block")).distinct()
            .groupBy("mid", "block").count().where(F.col("count") >= F.lit(min_accounts)))
    return _near_windows(ev.where(_is_coupon() | _is_click()), busy, n)


def alert_windows(events: DataFrame, min_accounts: int = DEFAULT_MIN_ACCOUNTS,
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """(mid, start) of windows where at least ``min_accounts`` distinct non-null
    accounts claimed a coupon and nothing was clicked.

    Only coupon claims with an account and clicks can change that decision.  The
    number of accounts and of click panes per window start is a running sum of
    +1/-1 marks per device (at most two marks per signal pane, instead of copying
    each pane into its 60 windows); the starts of segments with enough accounts
    and no click are then listed.  Claims and clicks are marked together, so the events are
    read once."""
    n = _panes_per_window(window_ms, slide_ms)
    ev = _with_pane(events, slide_ms).where((_is_coupon() & F.col("uid").isNotNull()) | _is_click())
    points = ev.select("mid", F.when(_is_coupon(), F.col("uid")).alias("account"), "pane").distinct()
    marks = _run_marks(points, n)
    per_pos = marks.groupBy("mid", "pos").agg(F.sum("accounts").alias("da"), F.sum("clicks").alias("dc"))
    order = Window.partitionBy("mid").orderBy("pos")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = per_pos.select(
        "mid", "pos", F.sum("da").over(running).alias("accounts"), F.sum("dc").over(running).alias("clicks"),
        F.lead("pos").over(order).alias("next"))
    alerting = levels.where((F.col("accounts") >= F.lit(min_accounts)) & (F.col("clicks") == 0))
    return alerting.select("mid", F.explode(F.sequence("pos", F.col("next") - 1)).alias("start"))


def last_in_minute(windows: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """(mid, start) of the last of a device's windows that end in the same UTC minute."""
    end = F.col("start") * F.lit(slide_ms) + F.lit(window_ms)
    return windows.groupBy("mid", F.floor(end / F.lit(60_000)).alias("minute")).agg(
        F.max("start").alias("start")).select("mid", "start")


def coupon_alerts(events: DataFrame, min_accounts: int = DEFAULT_MIN_ACCOUNTS,
                  window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS, per_minute: bool = False) -> DataFrame:
    """Alerting device windows with their evidence; ``ts`` is the window end in
    epoch ms, so replaying the same events gives the same alerts.  ``per_minute``
    gathers only the last window of each device and minute.

    The windows are stored before their evidence is gathered: they are few, and once their size is
    known the events near them are picked out without shuffling all events."""
    deciding = _deciding_events(events, min_accounts, window_ms, slide_ms)
    keys = alert_windows(deciding, min_accounts, window_ms, slide_ms)
    if per_minute:
        keys = last_in_minute(keys, window_ms, slide_ms)
    return alert_evidence(events, stored(keys, "alert-windows"), window_ms, slide_ms)


def alert_evidence(events: DataFrame, windows: DataFrame, window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS) -> DataFrame:
    """The (mid, start) ``windows`` with their accounts, items and actions."""
    n = _panes_per_window(window_ms, slide_ms)
    keyed = windows.select("mid", "start", _block("start", n).alias("block"))
    # Only events near an alerting window are regrouped.
    relevant = _near_windows(_with_pane(events, slide_ms), keyed, n).drop("pane", "block")
    held = keyed.join(_pane_groups(_pane_evidence(relevant, slide_ms), n), ["mid", "block"]).select(
        "mid", "start", _panes_of_window(F.col("start"), n).alias("w")).where(F.size("w") > 0)
    gathered = held.select("mid", "start", *_merged_panes(F.col("w")))
    start_ms = F.col("start") * F.lit(slide_ms)
    return gathered.select("mid", *_window_bounds(F.col("start"), window_ms, slide_ms),
                           "uids", "item_ids", "events",
                           (start_ms + F.lit(window_ms)).cast("bigint").alias("ts"))


def doc_id(mid: Column, ts_ms: Column) -> Column:
    """Device id immediately followed by the UTC minute ``yyyy-MM-dd HH:mm``."""
    return F.concat(mid, utc_minute_text_of_ms(ts_ms))


def with_doc_id(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("doc_id", doc_id(F.col("mid"), F.col("ts")))


def alerts_per_minute(alerts: DataFrame) -> DataFrame:
    """At most one alert per device and UTC minute: the one with the greatest ts."""
    best = F.max(F.struct("ts", "mid", "uids", "item_ids", "events")).alias("_a")
    per_doc = with_doc_id(alerts).groupBy("doc_id").agg(best)
    return per_doc.select(
        "doc_id", *[F.col(f"_a.{c}").alias(c) for c in ["mid", "uids", "item_ids", "events", "ts"]],
    ).withColumn("alert_date", utc_date_of_ms(F.col("ts")))


def alert_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, body) with body the alert as a JSON object."""
    body = F.to_json(F.struct("mid", "uids", "item_ids", "events", "ts"))
    return docs.select("doc_id", body.alias("body"))


def alert_summary(docs: DataFrame) -> DataFrame:
    """Per alert day: alert documents, alerting devices and distinct accounts that
    claimed coupons in them.  Accounts are exploded and counted distinct (a
    two-level aggregate) rather than gathered into one list per day."""
    per_day = docs.groupBy("alert_date").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices"))
    accounts = (docs.select("alert_date", F.explode("uids").alias("uid")).distinct()
                .groupBy("alert_date").agg(F.count(F.lit(1)).alias("accounts")))
    return per_day.join(accounts, "alert_date", "left").select(
        "alert_date", "alerts", "devices", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"))
