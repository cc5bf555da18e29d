"""What accounts do over time: visits, and the page view that led to a purchase.

Both follow the order of an account's events.  An account may send a large share of all
events, so they are first reduced per account and hour of event time; only the few rows left
per hour are then put in order per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000

#: Longest pause within a visit.
PAUSE_MS = 30 * 60_000


def _hour() -> Column:
    return F.floor(F.col("ts") / HOUR_MS).alias("hour")


def visits(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Events ``empId, seq, ts, page, purchase, x`` as one row per visit of an account.

    The next event belongs to a visit if it is at most ``pause_ms`` after the one before.  Returns ``empId,
    start, end, events, entry_page, purchases, x``; ``entry_page`` is the page of the first event that has
    one.  Events without an account belong to no visit.
    """
    # Half a millisecond more lets a pause of exactly this length pass.
    window = F.session_window(F.timestamp_millis("ts"), f"{pause_ms * 1000 + 500} microseconds")
    page = F.when(F.col("page").isNotNull(), F.struct("ts", "seq", "page"))
    pieces = events.where(F.col("empId").isNotNull()).groupBy("empId", _hour(), window).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events"),
        F.min(page).alias("entry"), F.count_if("purchase").alias("purchases"), F.sum(F.when(F.col("purchase"), F.col("x"))).alias("x"),
    )
    order = Window.partitionBy("empId").orderBy("start")
    starts = F.coalesce(F.col("start") - F.lag("end").over(order) > pause_ms, F.lit(True))
    numbered = pieces.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order))
    return numbered.groupBy("empId", "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"),
        F.min("entry")["page"].alias("entry_page"), F.sum("purchases").alias("purchases"), F.coalesce(F.sum("x"), F.lit(0.0)).alias("x"),
    ).drop("visit")


def credit_last_view(events: DataFrame) -> DataFrame:
    """Purchases with the ``ref`` of their account's last page view before them, however long ago.

    ``events`` has ``empId, seq, ts, purchase, x, ref``; a row that is no purchase is a view.  Order is by ``ts``, then
    ``seq``.  Returns ``ts, x, ref``, with a NULL ``ref`` where there was no view or the account is NULL.
    """
    events = events.withColumn("hour", _hour())
    view = F.when(~F.col("purchase"), F.struct("ts", "seq", "ref"))
    known = events.where(F.col("empId").isNotNull())
    by_hour = known.groupBy("empId", "hour").agg(F.max(view).alias("latest"))
    earlier = Window.partitionBy("empId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = by_hour.select("empId", "hour", F.max("latest").over(earlier).alias("before"))
    within = Window.partitionBy("empId", "hour").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = known.withColumn("view", F.last(view, ignorenulls=True).over(within)).where("purchase")
    credited = seen.join(before, ["empId", "hour"]).select("ts", "x", F.coalesce("view", "before")["ref"].alias("ref"))
    # Purchases without an account wait for no view, so they need no order.
    nobody = events.where(F.col("empId").isNull() & F.col("purchase")).select("ts", "x", F.lit(None).cast(events.schema["ref"].dataType).alias("ref"))
    return credited.unionByName(nobody)
