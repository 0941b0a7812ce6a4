"""Trending items: the most popular items of every window, kept up to date while the topic is read.

Every event counts, however late it arrives. Each micro-batch adds its counts per
window and item to a log with one table per day, then ranks the windows it has
touched again on all their counts. A late event therefore rewrites the list of
its own window once, and costs a look at its own day. Nothing is kept in memory
between batches, and a batch that is run again after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.operators.ranking import top_k_per_group
from sessionflow.sources.sinks import append_once, latest_per_key, read_all, upsert_once

WINDOW, TOP = "5 minutes", 10


def window_item_counts(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Events per window and item, for events with an item and a time."""
    known = events.filter(F.col("aid").isNotNull() & F.col("event_time").isNotNull())
    counts = known.groupBy(F.window("event_time", size).alias("w"), "aid").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "aid", "count")


def trending_items(counts: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` items with the most events of each window, ties by smaller item, from counts in any number of parts."""
    totals = counts.groupBy("window_start", "window_end", "aid").agg(F.sum("count").alias("count"))
    return top_k_per_group(totals, ["window_start"], [F.col("count").desc(), F.col("aid")], k).select(
        "window_start", "window_end", "rank", "aid", "count")


def stream_trending_items(events: DataFrame, root: str, checkpoint: str, size: str = WINDOW, k: int = TOP,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the lists of ``read_trending`` up to date with a stream of decoded events."""
    store = upsert_once(f"{root}/trending_items")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = window_item_counts(batch, size).withColumn("day", F.date_format("window_start", "yyyy-MM-dd")).persist()
        try:
            days = sorted(r.day for r in counts.select("day").distinct().collect())
            for day in days:
                append_once(f"{root}/item_counts/{day}")(counts.filter(F.col("day") == day).drop("day"), batch_id)
            touched = counts.select("window_start").distinct()
            for day in days:
                known = read_all(spark, f"{root}/item_counts/{day}")
                lists = trending_items(known.join(touched, "window_start", "left_semi"), k)
                part = lists if day == days[0] else part.unionByName(lists)
            if days:
                store(part.groupBy("window_start", "window_end").agg(
                    F.sort_array(F.collect_list(F.struct("rank", "aid", "count"))).alias("items")), batch_id)
        finally:
            counts.unpersist()

    return (events.writeStream.queryName("trending_items").trigger(**(trigger or {"availableNow": True}))
            .option("checkpointLocation", checkpoint).foreachBatch(sink).start())


def read_trending(spark: SparkSession, root: str) -> DataFrame:
    """One row per window and rank: the latest list of each window."""
    lists = latest_per_key(read_all(spark, f"{root}/trending_items"), "window_start")
    return lists.select("window_start", "window_end", F.inline("items")).select(
        "window_start", "window_end", "rank", "aid", "count")
