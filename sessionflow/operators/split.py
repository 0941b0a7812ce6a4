"""Temporal train/validation split, labels and split checks.

The split is decided per session from one global bound (the latest event time
minus ``test_days``), attached as a scalar subquery so the whole plan stays
lazy. Labels are computed for the single seeded cut of each validation
session, not for every prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, DAY_MS, ORDERS, is_type
from sessionflow.operators.events import nest_sessions, ordered_events

HOUR_MS = 3_600_000
SPLIT_ORDER = ("ts", "seq", "aid", "type")


def future_labels(flat: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """For every event but a session's last: the next click and all later carts and orders.

    Sessions are cut into ``bucket_ms`` time buckets (events with equal ``ts``
    share one), so a very long session is spread over many tasks. Within a
    bucket the later-event sets grow walking backwards with a growing frame.
    What lies beyond the bucket comes from a summary with one row per
    (session, bucket): the rows before it (for ``pos``), the first click of
    the nearest later bucket, and every carted or ordered item listed once,
    at the bucket of its last occurrence, so the carried sets are built
    without duplicates.
    """
    events = ordered_events(flat).withColumn("_b", F.floor(F.col("ts") / F.lit(bucket_ms)))
    order = [F.col(c) for c in SPLIT_ORDER]
    asc = Window.partitionBy("session", "_b").orderBy(*order)
    desc = Window.partitionBy("session", "_b").orderBy(F.col("_pos_in").desc())
    later = desc.rowsBetween(Window.unboundedPreceding, -1)
    local = events.withColumn("_pos_in", F.row_number().over(asc) - 1).select(
        "session", "_b", "aid", "_pos_in",
        F.row_number().over(desc).alias("_from_end"),
        F.last(F.when(is_type("type", CLICKS), F.col("aid")), ignorenulls=True).over(later).alias("_click"),
        F.collect_set(F.when(is_type("type", CARTS), F.col("aid"))).over(later).alias("_carts"),
        F.collect_set(F.when(is_type("type", ORDERS), F.col("aid"))).over(later).alias("_orders"),
    )

    def last_bucket_of(t: str) -> DataFrame:
        return (events.filter(is_type("type", t)).groupBy("session", "aid").agg(F.max("_b").alias("_b"))
                .groupBy("session", "_b").agg(F.collect_list("aid").alias(f"_new_{t}")))

    first_click = F.min_by(F.col("aid"), F.when(is_type("type", CLICKS), F.struct(*order)))
    per_bucket = (events.groupBy("session", "_b")
                  .agg(F.count(F.lit(1)).alias("_n"), first_click.alias("_first_click"))
                  .join(last_bucket_of(CARTS), ["session", "_b"], "left")
                  .join(last_bucket_of(ORDERS), ["session", "_b"], "left"))
    before = Window.partitionBy("session").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("session").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    empty = F.array().cast("array<bigint>")
    carry = per_bucket.select(
        "session", "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.count(F.lit(1)).over(after).alias("_later_buckets"),
        F.last("_first_click", ignorenulls=True).over(after).alias("_carry_click"),
        F.flatten(F.collect_list(F.coalesce(f"_new_{CARTS}", empty)).over(after)).alias("_carry_carts"),
        F.flatten(F.collect_list(F.coalesce(f"_new_{ORDERS}", empty)).over(after)).alias("_carry_orders"),
    )
    labelled = local.join(carry, ["session", "_b"], "inner")
    not_last = (F.col("_from_end") > 1) | (F.col("_later_buckets") > 0)
    return labelled.filter(not_last).select(
        "session", (F.col("_offset") + F.col("_pos_in")).cast("int").alias("pos"), "aid",
        F.coalesce("_click", "_carry_click").alias("next_click"),
        F.array_sort(F.array_union("_carts", F.coalesce("_carry_carts", empty))).alias("later_carts"),
        F.array_sort(F.array_union("_orders", F.coalesce("_carry_orders", empty))).alias("later_orders"),
    )


def split_bound(flat: DataFrame, test_days: int = 7) -> DataFrame:
    """One row: ``split_ts = max(ts) - test_days`` over timed events with an item."""
    return ordered_events(flat).agg((F.max("ts") - F.lit(test_days * DAY_MS)).alias("split_ts"))


def split_sessions(flat: DataFrame, test_days: int = 7) -> DataFrame:
    """Each session with events is 'train' if its first event is at or before the bound, else 'valid'."""
    events = ordered_events(flat)
    firsts = events.groupBy("session").agg(F.min("ts").alias("first_ts"))
    bound = split_bound(flat, test_days).scalar()
    return firsts.select(
        "session", "first_ts", bound.alias("split_ts"),
        F.when(F.col("first_ts") <= bound, F.lit("train")).otherwise(F.lit("valid")).alias("split"),
    )


def _events_of(flat: DataFrame, split: DataFrame, which: str) -> DataFrame:
    ids = split.filter(F.col("split") == which).select("session", "split_ts")
    return ordered_events(flat).join(ids, "session", "inner")


def train_events(flat: DataFrame, split: DataFrame) -> DataFrame:
    """Events of train sessions strictly before the split time."""
    return _events_of(flat, split, "train").filter(F.col("ts") < F.col("split_ts")).drop("split_ts")


def train_sessions(flat: DataFrame, split: DataFrame, min_events: int = 2) -> DataFrame:
    """Train sessions trimmed to ``ts < split_ts``, nested in split order, at least ``min_events``."""
    return nest_sessions(train_events(flat, split), min_events=min_events, order=SPLIT_ORDER)


def train_items(flat: DataFrame, split: DataFrame) -> DataFrame:
    """Distinct items of the trimmed train events, before short sessions are dropped."""
    return train_events(flat, split).select("aid").distinct()


def valid_sessions(flat: DataFrame, split: DataFrame, items: DataFrame, min_events: int = 2) -> DataFrame:
    """Validation sessions restricted to known items, then at least ``min_events`` events.

    The item vocabulary is bounded by the catalogue; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold.
    """
    known = _events_of(flat, split, "valid").drop("split_ts").join(items, "aid", "left_semi")
    return nest_sessions(known, min_events=min_events, order=SPLIT_ORDER)


def cut_hash(session_col: str = "session", seed: int = 42) -> F.Column:
    """First 8 hex digits of ``md5('<seed>:<session>')`` as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(session_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def validation_pairs(valid: DataFrame, seed: int = 42) -> DataFrame:
    """Cut each session at ``1 + h mod (n - 1)`` into input events and next-event labels.

    ``clicks`` is the first clicked item after the cut (item 0 is valid),
    ``carts`` and ``orders`` the sorted distinct items carted or ordered after
    it. Sessions with no label at all are dropped.
    """
    n = F.size("events")
    cut = (F.lit(1) + F.pmod(cut_hash("session", seed), F.greatest(n - 1, F.lit(1)))).cast("int")
    staged = valid.select("session", "events", cut.alias("_cut"), n.alias("_n"))
    after = F.slice("events", F.col("_cut") + 1, F.col("_n") - F.col("_cut"))

    def items_of(t):
        return F.array_sort(F.array_distinct(F.transform(F.filter(after, lambda e: e["type"] == F.lit(t)),
                                                         lambda e: e["aid"])))

    clicks = F.try_element_at(F.filter(after, lambda e: e["type"] == F.lit(CLICKS)), F.lit(1))["aid"]
    labelled = staged.select(
        "session",
        F.slice("events", 1, F.col("_cut")).alias("input_events"),
        F.struct(clicks.alias("clicks"), items_of(CARTS).alias("carts"), items_of(ORDERS).alias("orders")).alias("labels"),
    )
    has_label = (F.col("labels.clicks").isNotNull() | (F.size("labels.carts") > 0)
                 | (F.size("labels.orders") > 0))
    return labelled.filter(has_label)


def label_coverage(pairs: DataFrame) -> DataFrame:
    """Sessions with a click, cart or order label, and with none; all four rows always present."""
    has_click = F.col("labels.clicks").isNotNull()
    has_cart = F.coalesce(F.size("labels.carts") > 0, F.lit(False))
    has_order = F.coalesce(F.size("labels.orders") > 0, F.lit(False))
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(has_click).alias("clicks"),
        F.count_if(has_cart).alias("carts"),
        F.count_if(has_order).alias("orders"),
        F.count_if(~has_click & ~has_cart & ~has_order).alias("none"),
    )
    long = row.select("n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("label"), F.col(name).alias("sessions"))
        for name in ("clicks", "carts", "orders", "none")
    ])).alias("r"))
    return long.select(
        "r.label", F.col("r.sessions").cast("bigint").alias("sessions"),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("r.sessions") / F.col("n")).otherwise(F.lit(0.0)).alias("pct"),
    )


def audit_split(train: DataFrame, pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Six split checks over all sessions: ``check, violations, passed``."""
    ids_mismatch = pairs.agg(F.count_if(F.col("input_events").isNull() != F.col("labels").isNull()).alias("v"))
    overlap = (train.select("session").distinct()
               .join(pairs.select("session").distinct(), "session", "inner").agg(F.count(F.lit(1)).alias("v")))
    empty_train = train.agg(F.count_if(F.coalesce(F.size("events"), F.lit(0)) <= 0).alias("v"))
    empty_input = pairs.agg(F.count_if(F.coalesce(F.size("input_events"), F.lit(0)) <= 0).alias("v"))
    unknown = (pairs.select(F.explode("input_events.aid").alias("aid")).distinct()
               .join(items, "aid", "left_anti").agg(F.count(F.lit(1)).alias("v")))
    ts = F.col("input_events.ts")
    unordered = pairs.agg(F.count_if(ts != F.array_sort(ts)).alias("v"))
    checks = [
        ("input_label_ids_match", ids_mismatch),
        ("no_train_overlap", overlap),
        ("no_empty_train", empty_train),
        ("no_empty_input", empty_input),
        ("no_unknown_items", unknown),
        ("time_ordered", unordered),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("violations") == 0)


def profile_table(df: DataFrame) -> DataFrame:
    """Row count, Spark type name and null count of every column, in one pass."""
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    long = row.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("nulls"))
        for i, f in enumerate(fields)
    ])).alias("p"))
    return long.select("p.column", "p.data_type", F.col("p.nulls").cast("bigint").alias("nulls"),
                       F.col("_rows").cast("bigint").alias("rows"))
