"""How items sell: abandoned carts, time from first click to order, and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, ORDERS, count_type, is_type, safe_ratio
from sessionflow.operators.events import ordered_events

#: Width of the first counts by which a middle value is found, as a power of two.
COARSE_BITS = 16


def middle_values(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the value at zero-based index floor(n / 2) of its n sorted whole numbers, as ``middle``.

    Counts per coarse range tell which range holds it; only the values of that
    range are then counted one by one. Both counts are summed before the
    shuffle, so a key with a large share of all rows is not sorted by one task.
    """
    coarse = F.shiftright(F.col(value), COARSE_BITS).alias("range")
    below = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(key, coarse).agg(F.count(F.lit(1)).alias("c")).select(
        key, "range", "c", F.coalesce(F.sum("c").over(below), F.lit(0)).alias("before"),
        F.floor(F.sum("c").over(Window.partitionBy(key)) / 2).alias("index"))
    held = ranges.filter((F.col("before") <= F.col("index")) & (F.col("index") < F.col("before") + F.col("c")))
    upto = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = (values.select(key, value, coarse).join(held.select(key, "range", (F.col("index") - F.col("before")).alias("index")),
                                                   [key, "range"])
            .groupBy(key, value).agg(F.count(F.lit(1)).alias("c"), F.first("index").alias("index")))
    reached = near.withColumn("upto", F.sum("c").over(upto)).filter(F.col("upto") > F.col("index"))
    return reached.groupBy(key).agg(F.min(value).alias("middle"))


def purchase_report(flat: DataFrame) -> DataFrame:
    """One row per carted or ordered item: abandoned carts, repeat orders and the median time to order.

    Events equal in session, item, time and type count once. A cart is abandoned
    if its session never orders the item. The time to order runs from a session's
    first click on the item to its first order from then on.
    """
    events = ordered_events(flat).select("session", "aid", "ts", "type").distinct()
    sessions = events.groupBy("session", "aid").agg(
        F.bool_or(is_type("type", CARTS)).alias("carted"), count_type("type", ORDERS).alias("orders"),
        F.min(F.when(is_type("type", CLICKS), F.col("ts"))).alias("clicked"))
    items = sessions.groupBy("aid").agg(
        F.count_if("carted").alias("cart_sessions"), F.count_if(F.col("orders") > 0).alias("order_sessions"),
        F.count_if(F.col("carted") & (F.col("orders") == 0)).alias("abandoned_sessions"),
        F.count_if(F.col("orders") >= 2).alias("repeat_sessions"),
    ).filter((F.col("cart_sessions") > 0) | (F.col("order_sessions") > 0))
    clicked = sessions.filter("clicked is not null and orders > 0").select("session", "aid", "clicked")
    waits = (events.filter(is_type("type", ORDERS)).join(clicked, ["session", "aid"]).filter(F.col("ts") >= F.col("clicked"))
             .groupBy("session", "aid").agg((F.min("ts") - F.first("clicked")).alias("ms")))
    return items.join(middle_values(waits, "aid", "ms"), "aid", "left").select(
        "aid", "cart_sessions", "order_sessions", "abandoned_sessions",
        safe_ratio(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_rate"), "repeat_sessions",
        (F.col("middle") / F.lit(1000.0)).alias("median_sec_to_order"))
