"""Recommenders over whole tables of histories.

A history table has key columns (a session id, or an event id for replayed
prefixes) and ``items array<bigint>`` in time order. Results are long form
``keys..., objective, rank, aid[, score]``; ``ranked_lists`` turns them into the
three ranked arrays served per request.

Co-visitation scoring of sessions joins each history event with one row of its
item's neighbours. Only when a key's events have met are the neighbours unfolded
and summed per (key, objective, candidate), so a task holds the candidates of its
own keys and no more. Live histories, which extend one another, are
scored from packed neighbours instead (``neighbours``). Popular items are a bounded top-k table (at most 3 * 2k rows), so
they travel as a scalar subquery of three arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, EVENT_TYPES, ORDERS
from sessionflow.operators.neighbours import BASE, exact_parts, neighbour_lists
from sessionflow.operators.ranking import top_k_per_group

EXACT = "decimal(38,0)"
BUYS = "buys"
OBJECTIVES = EVENT_TYPES


@dataclass
class CovisitModel:
    """The three co-visitation matrices.

    ``clicks`` carries ``exact`` (integer numerator of the time-weighted sum)
    and ``scale`` (the common denominator) besides ``weight``, so scores sum
    exactly and ties never depend on rounding.
    """

    carts_orders: DataFrame | None
    buy2buy: DataFrame | None
    clicks: DataFrame | None


def exploded(histories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per history event (repeats kept): ``keys..., aid``."""
    return histories.select(*keys, F.explode("items").alias("aid"))


def _edges(model: CovisitModel) -> DataFrame | None:
    parts = []
    if model.clicks is not None:
        parts.append(model.clicks.select(
            "aid1", "aid2", F.lit(CLICKS).alias("objective"),
            F.col("exact").cast(EXACT).alias("exact"), F.col("scale").cast("double").alias("scale")))
    for matrix, factor in ((model.carts_orders, 1), (model.buy2buy, 2)):
        if matrix is not None:
            parts.append(matrix.select(
                "aid1", "aid2", F.lit(BUYS).alias("objective"),
                (F.col("weight") * F.lit(factor)).cast(EXACT).alias("exact"), F.lit(1.0).alias("scale")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def covisit_recommend(histories: DataFrame, model: CovisitModel, keys: Sequence[str] = ("session",),
                      k: int = 20) -> DataFrame:
    """Top ``k`` unseen co-visited items per key and objective.

    Clicks score with the clicks matrix; carts and orders with carts-orders
    plus twice buy2buy (identical lists). Every history event adds its
    neighbours' weights again. Ties go to the smaller item. Keys without
    candidates give no rows.
    """
    keys = list(keys)
    edges = _edges(model)
    if edges is None:
        return histories.sparkSession.createDataFrame(
            [], ", ".join([f"{c} {histories.schema[c].dataType.simpleString()}" for c in keys])
            + ", objective string, rank int, aid bigint, score double")
    edge = F.struct("aid2", (F.col("objective") == BUYS).alias("buys"), *exact_parts("exact"))
    near = edges.groupBy("aid1").agg(F.collect_list(edge).alias("e"), F.max("scale").alias("scale")).select(
        "aid1", "e.aid2", "e.buys", "e.high", "e.low", "scale")
    met = exploded(histories, keys).join(near, F.col("aid") == F.col("aid1"), "left").repartition(*keys)
    # An event's own item is a candidate without a weight, which marks it as seen.
    own = F.array(*[F.struct(F.col("aid").alias("aid2"), F.lit(buys).alias("buys"), F.lit(None).cast("bigint").alias("high"),
                             F.lit(None).cast("bigint").alias("low")) for buys in (False, True)])
    cand = met.select(*keys, "scale", F.inline(F.concat(
        own, F.coalesce(F.arrays_zip("aid2", "buys", "high", "low"), F.slice(own, 1, 0)))))
    scored = (cand.groupBy(*keys, "buys", F.col("aid2").alias("aid"))
              .agg(F.sum("high").alias("high"), F.sum("low").alias("low"), F.max("scale").alias("scale"),
                   F.max(F.col("high").isNull()).alias("seen"))
              .filter(~F.col("seen"))
              .select(*keys, F.when(F.col("buys"), F.lit(BUYS)).otherwise(F.lit(CLICKS)).alias("objective"), "aid",
                      (F.col("high").cast("decimal(20,0)") * F.lit(BASE).cast("decimal(13,0)") + F.col("low")).alias("exact"),
                      F.when(F.col("buys"), F.lit(1.0)).otherwise(F.col("scale")).alias("scale")))
    ranked = top_k_per_group(scored, keys + ["objective"], [F.col("exact").desc(), F.col("aid").asc()], k)
    out = ranked.select(
        *keys, "objective", F.col("rank").cast("int").alias("rank"), "aid",
        (F.col("exact").cast("double") / F.col("scale")).alias("score"),
    )
    return _expand_buys(out)


def _expand_buys(df: DataFrame) -> DataFrame:
    objective = F.when(F.col("objective") == BUYS, F.array(F.lit(CARTS), F.lit(ORDERS))).otherwise(
        F.array(F.col("objective")))
    return df.withColumn("objective", F.explode(objective))


def _neighbour_edges(edges: DataFrame) -> DataFrame:
    return edges.select("aid1", "aid2", (F.col("objective") == BUYS).alias("buys"), "exact", "scale")


def popular_pool(popular: DataFrame, depth: int, time_scope: str = "all_time") -> DataFrame:
    """One row, one struct of three arrays: the first ``depth`` popular items of each type, by rank."""
    top = popular.filter((F.col("time_scope") == time_scope) & (F.col("rank") <= depth))

    def ranked(t):
        picked = F.collect_list(F.when(F.col("event_type") == t, F.struct("rank", "aid")))
        return F.transform(F.sort_array(picked), lambda s: s["aid"]).alias(f"pool_{t}")

    return top.agg(F.struct(*[ranked(t) for t in OBJECTIVES]).alias("pool"))


def _pool_for(objective_col: Column) -> Column:
    return (F.when(objective_col == CLICKS, F.col(f"pool_{CLICKS}"))
            .when(objective_col == CARTS, F.col(f"pool_{CARTS}"))
            .otherwise(F.col(f"pool_{ORDERS}")))


def _explode_list(df: DataFrame, keys: Sequence[str], list_col: str) -> DataFrame:
    return df.select(*keys, "objective", F.posexplode(list_col).alias("_pos", "aid")).select(
        *keys, "objective", (F.col("_pos") + 1).cast("int").alias("rank"), "aid")


def popular_recommend(histories: DataFrame, popular: DataFrame, keys: Sequence[str] = ("session",),
                      k: int = 20) -> DataFrame:
    """For keys with an empty history: the first ``k`` popular items of each type.

    A type without popular items gives no rows; no placeholder ids are invented.
    """
    keys = list(keys)
    empty = histories.filter(F.coalesce(F.size("items"), F.lit(0)) == 0).select(*keys)
    pool = popular_pool(popular, k).scalar()
    per_obj = empty.select(
        *keys, F.explode(F.array(*[F.lit(t) for t in OBJECTIVES])).alias("objective"),
        *[pool[f"pool_{t}"].alias(f"pool_{t}") for t in OBJECTIVES])
    listed = per_obj.select(*keys, "objective", F.slice(_pool_for(F.col("objective")), 1, k).alias("_list"))
    return _explode_list(listed, keys, "_list")


def ranked_lists(long: DataFrame, keys: Sequence[str], objectives: Sequence[str] = OBJECTIVES) -> DataFrame:
    """Long-form recommendations to one row per key with an aid array per objective."""
    def lst(t):
        picked = F.collect_list(F.when(F.col("objective") == t, F.struct("rank", "aid")))
        return F.transform(F.sort_array(picked), lambda s: s["aid"]).alias(t)

    return long.groupBy(*keys).agg(*[lst(t) for t in objectives])


def cold_start_recommend(histories: DataFrame, covisit: DataFrame, popular: DataFrame,
                         keys: Sequence[str] = ("session",), k: int = 20) -> DataFrame:
    """Co-visitation lists topped up with the first ``2k`` popular items of the matching type.

    Popular items already in the history or the list are skipped; the list may
    stay shorter than ``k``. Empty histories take ``popular_recommend``.
    """
    keys = list(keys)
    with_items = histories.filter(F.coalesce(F.size("items"), F.lit(0)) > 0).select(*keys, "items")
    recs = ranked_lists(covisit, keys)
    pool = popular_pool(popular, 2 * k).scalar()
    base = (with_items.join(recs, keys, "left")
            .select(*keys, "items",
                    F.explode(F.array(*[F.struct(F.lit(t).alias("objective"),
                                                 F.coalesce(F.col(t), F.array().cast("array<bigint>")).alias("recs"),
                                                 pool[f"pool_{t}"].alias("pool"))
                                        for t in OBJECTIVES])).alias("o")))
    filled = base.select(*keys, F.col("o.objective").alias("objective"),
                         _filled(F.col("items"), F.col("o.recs"), F.col("o.pool"), k).alias("_list"))
    return _explode_list(filled, keys, "_list").unionByName(popular_recommend(histories, popular, keys, k))


def _filled(items: Column, recs: Column, pool: Column, k: int) -> Column:
    """A list topped up to ``k`` from a pool, without items that are in the history or the list."""
    fill = F.filter(pool, lambda x: ~F.array_contains(items, x) & ~F.array_contains(recs, x))
    return F.slice(F.concat(recs, fill), 1, k)


def successor_recommend(histories: DataFrame, keys: Sequence[str] = ("session",), k: int = 20) -> DataFrame:
    """Model-free fallback, only on request: the ``k`` item ids following the last seen item."""
    keys = list(keys)
    last = F.try_element_at("items", F.lit(-1))
    return (histories.filter(F.coalesce(F.size("items"), F.lit(0)) > 0)
            .select(*keys, F.posexplode(F.sequence(last + 1, last + k)).alias("_pos", "aid"))
            .select(*keys, (F.col("_pos") + 1).cast("int").alias("rank"), "aid"))


COLD_START, COVISITATION, SEQUENCE_MODEL = "cold_start", "covisitation", "sasrec_deep_learning"


def route(length: Column, cold_below: int = 3, sequence_from: int = 10) -> Column:
    """Model for a history length: cold start under 3, co-visitation 3 to 9, sequence model from 10."""
    return (F.when(length < cold_below, F.lit(COLD_START))
            .when(length < sequence_from, F.lit(COVISITATION))
            .otherwise(F.lit(SEQUENCE_MODEL)))


def hybrid_recommend(histories: DataFrame, model: CovisitModel, popular: DataFrame, sequence_fn,
                     keys: Sequence[str] = ("session",), k: int = 20,
                     cold_below: int = 3, sequence_from: int = 10, growing: Sequence[str] = ()) -> DataFrame:
    """Route each key by history length and return ``session_length, model_used`` and three lists.

    ``sequence_fn(histories, keys, k)`` gives the sequence model's long-form
    lists; if it has a method ``lists``, that gives them with one row per key.
    Each recommender runs only on the keys routed to it. The co-visitation
    tier gets no popular fill, so its lists may be short. Live histories name
    in ``growing`` the columns that tell them apart (see ``neighbour_lists``).
    """
    keys = list(keys)
    n = F.coalesce(F.size("items"), F.lit(0))
    none = F.array().cast("array<bigint>")
    pool = popular_pool(popular, 2 * k).scalar()

    def tier(lists, length, clicks, carts, orders):
        return lists.select(*keys, length.cast("bigint").alias("session_length"),
                            route(length, cold_below, sequence_from).alias("model_used"),
                            clicks.alias("predicted_clicks"), carts.alias("predicted_carts"),
                            orders.alias("predicted_orders"))

    unseen = tier(histories.filter(n == 0), F.lit(0), *[F.slice(pool[f"pool_{t}"], 1, k) for t in OBJECTIVES])
    short = histories.filter((n > 0) & (n < sequence_from))
    edges = _edges(model)
    if edges is None:
        near = short.select(*keys, "items", none.alias("clicks"), none.alias("buys"))
    else:
        near = neighbour_lists(short, _neighbour_edges(edges), keys, k, growing)
    near = near.withColumns({f"_pool_{t}": pool[f"pool_{t}"] for t in OBJECTIVES})
    few = tier(near, F.size("items"), *[
        F.when(F.size("items") < cold_below, _filled(F.col("items"), F.col(recs), F.col(f"_pool_{t}"), k))
        .otherwise(F.col(recs)) for t, recs in ((CLICKS, "clicks"), (CARTS, "buys"), (ORDERS, "buys"))])
    deep = histories.filter(n >= sequence_from)
    if hasattr(sequence_fn, "lists"):
        ranked = sequence_fn.lists(deep.withColumn("_n", n), [*keys, "_n"], k)
    else:
        ranked = deep.select(*keys, n.alias("_n")).join(ranked_lists(sequence_fn(deep, keys, k), keys), keys, "left")
    many = tier(ranked, F.col("_n"), *[F.coalesce(F.col(t), none) for t in OBJECTIVES])
    return unseen.unionByName(few).unionByName(many)


def covisit_coverage(histories: DataFrame, model: CovisitModel, keys: Sequence[str] = ("session",),
                     cold_below: int = 3, sequence_from: int = 10) -> DataFrame:
    """How often co-visitation has anything to say, per routing tier.

    Per tier of ``route``: histories, those holding an item with an edge in
    the clicks matrix, those with an edge in a buying matrix (carts-orders or
    buy2buy), and the two shares. A history without edges is served from the
    popular fill alone. The edge sources are one row per item (bounded by the
    catalogue), and each history is reduced to its distinct items before the
    join.
    """
    keys = list(keys)
    edges = _edges(model)
    n = F.coalesce(F.size("items"), F.lit(0))
    tiers = histories.select(*keys, route(n, cold_below, sequence_from).alias("model_used"))
    if edges is None:
        flags = tiers.select(*keys, F.lit(False).alias("_click"), F.lit(False).alias("_buy")).filter(F.lit(False))
    else:
        sources = edges.groupBy(F.col("aid1").alias("aid")).agg(
            F.bool_or(F.col("objective") == CLICKS).alias("_click"),
            F.bool_or(F.col("objective") == BUYS).alias("_buy"))
        items = exploded(histories, keys).distinct()
        flags = items.join(sources, "aid", "inner").groupBy(*keys).agg(
            F.bool_or("_click").alias("_click"), F.bool_or("_buy").alias("_buy"))
    counted = tiers.join(flags, keys, "left").groupBy("model_used").agg(
        F.count(F.lit(1)).alias("histories"),
        F.count_if(F.coalesce("_click", F.lit(False))).alias("with_click_edges"),
        F.count_if(F.coalesce("_buy", F.lit(False))).alias("with_buy_edges"),
    )
    return counted.select(
        "model_used", "histories", "with_click_edges", "with_buy_edges",
        (F.col("with_click_edges") / F.col("histories")).alias("click_coverage"),
        (F.col("with_buy_edges") / F.col("histories")).alias("buy_coverage"),
    )


SEQ_BUCKET = 1 << 20


def live_histories(events: DataFrame, ttl_ms: int | None = 30 * 60 * 1000,
                   seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """The live history at every event: its session's events since the latest idle gap.

    ``events`` are normalised (``event_id, session, aid, type, ts, seq``). A
    gap of at least ``ttl_ms`` in ``ts`` to the previous event (``seq`` order)
    starts a new history; ``ttl_ms=None`` never expires. Emits ``event_id,
    session, aid, type, items`` (aids of the history, this event last),
    ``prev_event_id`` (the previous event of the same history, else null) and
    ``history`` (the number of the live history in its session).

    Sessions are cut into ranges of ``seq_bucket`` sequence numbers so that
    no task orders more than one range of a session. The previous event, the
    history number and the items of a history's earlier ranges are carried
    over from a summary with one row per range (and per history in it).
    """
    b = events.withColumn("_b", F.floor(F.col("seq") / F.lit(seq_bucket)))
    in_b = Window.partitionBy("session", "_b").orderBy("seq")
    by_b = Window.partitionBy("session").orderBy("_b")
    last_of = b.groupBy("session", "_b").agg(F.max_by(F.struct("ts", "event_id"), "seq").alias("_last"))
    prev_last = last_of.select("session", "_b", F.lag("_last").over(by_b).alias("_carry"))
    stepped = b.select(
        "*", F.lag(F.struct("ts", "event_id")).over(in_b).alias("_prev_local")
    ).join(prev_last, ["session", "_b"], "inner").withColumn("_prev", F.coalesce("_prev_local", "_carry"))
    starts = F.col("_prev").isNull()
    if ttl_ms is not None:
        starts = starts | ((F.col("ts") - F.col("_prev.ts")) >= F.lit(ttl_ms))
    flagged = stepped.withColumn("_start", F.when(starts, F.lit(1)).otherwise(F.lit(0)))
    starts_before = (flagged.groupBy("session", "_b").agg(F.sum("_start").alias("_n"))
                     .select("session", "_b", F.coalesce(F.sum("_n").over(
                         by_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_seg0")))
    upto = in_b.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segmented = (flagged.withColumn("_seg_in", F.sum("_start").over(upto))
                 .join(starts_before, ["session", "_b"], "inner")
                 .withColumn("_seg", F.col("_seg0") + F.col("_seg_in")))
    part = (segmented.groupBy("session", "_seg", "_b")
            .agg(F.array_sort(F.collect_list(F.struct("seq", "aid"))).alias("_part")))
    earlier = Window.partitionBy("session", "_seg").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = part.select("session", "_seg", "_b", F.flatten(F.collect_list(
        F.transform("_part", lambda x: x["aid"])).over(earlier)).alias("_before"))
    grown = Window.partitionBy("session", "_b", "_seg").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return segmented.join(carried, ["session", "_seg", "_b"], "inner").select(
        "event_id", "session", "aid", "type", "ts", "seq",
        F.concat(F.coalesce("_before", F.array().cast("array<bigint>")),
                 F.collect_list("aid").over(grown)).alias("items"),
        F.when(F.col("_start") == 0, F.col("_prev.event_id")).alias("prev_event_id"),
        F.col("_seg").alias("history"),
    )


def prediction_log(events: DataFrame, model: CovisitModel, popular: DataFrame, sequence_fn,
                   k: int = 20, ttl_ms: int | None = 30 * 60 * 1000) -> DataFrame:
    """Batch form of the serving endpoint: the three lists after every event.

    Each event is a key of its own (``event_id``), recommended from its live
    history by ``hybrid_recommend``.
    """
    hist = live_histories(events, ttl_ms)
    return recommend_histories(hist, model, popular, sequence_fn, k)


def recommend_histories(histories: DataFrame, model: CovisitModel, popular: DataFrame, sequence_fn,
                        k: int = 20) -> DataFrame:
    """``hybrid_recommend`` keyed by event over the rows of ``live_histories``."""
    out = hybrid_recommend(histories, model, popular, sequence_fn, keys=["event_id", "session"], k=k,
                           growing=["session", "history"])
    return out.select("event_id", "session", "session_length", "model_used",
                      "predicted_clicks", "predicted_carts", "predicted_orders")


def replay_hits(histories: DataFrame, predictions: DataFrame, types: Sequence[str] = (CARTS, ORDERS)) -> DataFrame:
    """Hit flag of every cart or order against the lists issued after its previous event.

    ``histories`` are those of ``live_histories``. Only events whose previous
    event is in the same live history are checked; other events give no row.
    """
    prev = predictions.select(F.col("event_id").alias("prev_event_id"),
                              F.col("predicted_clicks").alias("_c"), F.col("predicted_carts").alias("_a"),
                              F.col("predicted_orders").alias("_o"))
    checked = (histories.filter(F.col("type").isin(list(types)) & F.col("prev_event_id").isNotNull())
               .select("event_id", "aid", "prev_event_id"))
    empty = F.array().cast("array<bigint>")
    hit = F.array_contains(F.concat(F.coalesce("_c", empty), F.coalesce("_a", empty), F.coalesce("_o", empty)),
                           F.col("aid"))
    return checked.join(prev, "prev_event_id", "inner").select("event_id", hit.alias("is_hit"))
