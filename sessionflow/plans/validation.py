"""Named queries of the temporal split, its audit, and the flagship offline experiment:
split the history, train on the train side, recommend for validation inputs, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, ORDERS
from sessionflow.operators import evaluation, recommend, split
from sessionflow.operators.events import flatten_sessions
from sessionflow.plans.common import history_events
from sessionflow.plans.models import train_serving_models
from sessionflow.runtime import fresh_path
from sessionflow.sources.sinks import append_table, replace_table, table_root


class SplitOutputs:
    """The split computed lazily once from the history's flat events."""

    def __init__(self, flat: DataFrame, test_days: int = 7, seed: int = 42):
        self.flat = flat
        self.split = split.split_sessions(flat, test_days)
        self.train = split.train_sessions(flat, self.split)
        self.items = split.train_items(flat, self.split)
        self.valid = split.valid_sessions(flat, self.split, self.items)
        self.pairs = split.validation_pairs(self.valid, seed)


def _outputs(spark: SparkSession, data_dir: str) -> SplitOutputs:
    return SplitOutputs(history_events(spark, data_dir))


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outputs(spark, data_dir).split


def train_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return replace_table(_outputs(spark, data_dir).train, table_root(spark, "train_sessions", out_dir))


def train_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outputs(spark, data_dir).items


def valid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outputs(spark, data_dir).valid


def validation_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inputs and labels of the validation sessions, both written as Parquet tables."""
    pairs = replace_table(_outputs(spark, data_dir).pairs, table_root(spark, "validation_pairs", out_dir))
    replace_table(pairs.select("session", "input_events"), table_root(spark, "test_inputs", out_dir))
    replace_table(pairs.select("session", "labels"), table_root(spark, "test_labels", out_dir))
    return pairs


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.label_coverage(_outputs(spark, data_dir).pairs)


def audit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _outputs(spark, data_dir)
    return split.audit_split(o.train, o.pairs, o.items)


def validation_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write train sessions, test inputs and labels, audit and profile them, return a summary row.

    The written tables are read back, so the summary, the audit and the
    profiles all see the same stored rows; a failed check is reported, not raised.
    """
    o = _outputs(spark, data_dir)

    def root(name: str) -> str:
        return table_root(spark, name, out_dir)

    train = replace_table(o.train, root("train_sessions"))
    items = replace_table(o.items, root("train_items"))
    pairs = replace_table(o.pairs, root("validation_pairs"))
    inputs = replace_table(pairs.select("session", "input_events"), root("test_inputs"))
    labels = replace_table(pairs.select("session", "labels"), root("test_labels"))
    audit = replace_table(split.audit_split(train, pairs, items), root("split_audit"))
    for name, df in (("train_sessions", train), ("test_inputs", inputs), ("test_labels", labels)):
        replace_table(split.profile_table(df), root(f"profile_{name}"))
    bound = split.split_bound(o.flat).scalar()
    return audit.agg(F.bool_and("passed").alias("passed")).select(
        bound.alias("split_ts"),
        train.agg(F.count(F.lit(1))).scalar().alias("train_sessions"),
        items.agg(F.count(F.lit(1))).scalar().alias("train_items"),
        o.valid.agg(F.count(F.lit(1))).scalar().alias("valid_sessions"),
        pairs.agg(F.count(F.lit(1))).scalar().alias("test_sessions"),
        F.coalesce(F.col("passed"), F.lit(True)).alias("passed"),
    )


def _truth() -> dict[str, F.Column]:
    """The labelled items of a validation row per objective."""
    empty = F.array().cast("array<bigint>")
    return {
        CLICKS: F.when(F.col("labels.clicks").isNull(), empty).otherwise(F.array(F.col("labels.clicks"))),
        CARTS: F.coalesce(F.col("labels.carts"), empty),
        ORDERS: F.coalesce(F.col("labels.orders"), empty),
    }


def recommend_and_score(pairs: DataFrame, train: DataFrame, spark: SparkSession, root: str,
                        k: int = 20) -> DataFrame:
    """Train on ``train`` sessions, recommend for ``pairs`` inputs, per-objective mean metrics."""
    train_flat = flatten_sessions(train)
    models = train_serving_models(spark, train_flat, root=root, with_sequence=False)
    histories = pairs.select("session", F.transform("input_events", lambda e: e["aid"]).alias("items"))
    cov = recommend.covisit_recommend(histories, models.covisit, k=k)
    lists = recommend.ranked_lists(recommend.cold_start_recommend(histories, cov, models.popular, k=k), ["session"])
    empty = F.array().cast("array<bigint>")
    joined = pairs.join(lists, "session", "left")
    truth = _truth()
    per_obj = joined.select("session", F.explode(F.array(*[
        F.struct(F.lit(o).alias("objective"), F.coalesce(F.col(o), empty).alias("p"), truth[o].alias("g"))
        for o in (CLICKS, CARTS, ORDERS)])).alias("x")).select("session", "x.objective", "x.p", "x.g")
    per_session = evaluation.evaluate_sessions(per_obj, pred_col="p", truth_col="g", types_col=None,
                                               keys=["session", "objective"])
    metrics = [m for m in evaluation.METRICS if m != "weighted_recall"]
    return evaluation.evaluate(per_session, metrics=metrics, group=["objective"])


def split_recommend_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             model_name: str = "covisitation_cold_start") -> DataFrame:
    """Flagship: split, write the split, train on train sessions, recommend, score and store metrics."""
    o = _outputs(spark, data_dir)
    root = out_dir or fresh_path(spark, "experiment")
    train = replace_table(o.train, f"{root}/train_sessions")
    pairs = replace_table(o.pairs, f"{root}/validation_pairs")
    metrics = replace_table(recommend_and_score(pairs, train, spark, f"{root}/models"), f"{root}/metrics")
    append_table(metrics.select(F.current_timestamp().alias("ts"), F.lit(model_name).alias("model_name"),
                                "objective", "metric_name", "metric_value"), f"{root}/metric_history")
    return metrics


def covisit_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per routing tier, the share of validation inputs with co-visitation edges from train matrices."""
    o = _outputs(spark, data_dir)
    root = out_dir or fresh_path(spark, "coverage")
    train = replace_table(o.train, f"{root}/train_sessions")
    models = train_serving_models(spark, flatten_sessions(train), root=f"{root}/models", with_sequence=False)
    histories = o.pairs.select("session", F.transform("input_events", lambda e: e["aid"]).alias("items"))
    return recommend.covisit_coverage(histories, models.covisit)


#: Names of the history lengths that models are compared on, with the longest history of each.
LENGTH_GROUPS = (("1-3", 3), ("4-10", 10), ("11+", None))


def compare_models(pairs: DataFrame, lists: dict[str, DataFrame], popular: DataFrame, k: int = 20) -> DataFrame:
    """Mean ranking metrics of several models on the same validation rows.

    ``lists`` holds, per model, one row per session with its ranked lists
    ``clicks``, ``carts`` and ``orders``; a missing list scores 0. The model
    ``popular`` gives the first ``k`` of ``popular`` whatever the history.
    Returns one row per model, objective, length group (and ``all``) and metric,
    with the number of sessions of the group.
    """
    empty, objectives = F.array().cast("array<bigint>"), (CLICKS, CARTS, ORDERS)
    size, group = F.size("input_events"), None
    for name, longest in LENGTH_GROUPS[:-1]:
        group = (F if group is None else group).when(size <= longest, F.lit(name))
    rows = pairs.select("session", group.otherwise(F.lit(LENGTH_GROUPS[-1][0])).alias("length_group"),
                        F.struct(*(g.alias(o) for o, g in _truth().items())).alias("truth"),
                        recommend.popular_pool(popular, k).scalar().alias("pool"))
    found = {"popular": {o: F.col(f"pool.pool_{o}") for o in objectives}}
    for model, its in lists.items():
        rows = rows.join(its.select("session", F.struct(*objectives).alias(model)), "session", "left")
        found[model] = {o: F.col(f"{model}.{o}") for o in objectives}
    per_list = rows.select("session", "length_group", F.inline(F.array(*(
        F.struct(F.lit(model).alias("model"), F.lit(o).alias("objective"), F.coalesce(of[o], empty).alias("p"),
                 F.col(f"truth.{o}").alias("g")) for model, of in found.items() for o in objectives))))
    keys = ["model", "objective", "length_group"]
    scored = evaluation.evaluate_sessions(per_list, pred_col="p", truth_col="g", types_col=None, keys=["session", *keys])
    both = F.explode(F.array(F.col("length_group"), F.lit("all")))
    means = evaluation.evaluate(scored.withColumn("length_group", both), group=keys,
                                metrics=[m for m in evaluation.METRICS if m != "weighted_recall"])
    sizes = rows.select(both.alias("length_group")).groupBy("length_group").agg(F.count(F.lit(1)).alias("sessions"))
    return means.join(sizes, "length_group").select(*keys, "metric_name", "sessions", "metric_value")


def model_comparison_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score popularity, co-visitation and the sequence model on the same validation sessions.

    Matrices and popularity come from the train sessions, and only their items
    count as known. The metrics are added to the metric history under each
    model's name, to choose which model serves which history length.
    """
    o, root = _outputs(spark, data_dir), out_dir or fresh_path(spark, "comparison")
    train = replace_table(o.train, f"{root}/train_sessions")
    known = train.select(F.explode("events.aid").alias("aid")).distinct()
    pairs = replace_table(split.validation_pairs(split.valid_sessions(o.flat, o.split, known)), f"{root}/validation_pairs")
    models = train_serving_models(spark, flatten_sessions(train), data_dir, root=f"{root}/models")
    histories = pairs.select("session", F.transform("input_events", lambda e: e["aid"]).alias("items"))
    lists = {
        "covisitation": recommend.ranked_lists(recommend.covisit_recommend(histories, models.covisit), ["session"]),
        "sequence": recommend.ranked_lists(models.sequence(histories, ["session"], 20), ["session"]),
    }
    metrics = replace_table(compare_models(pairs, lists, models.popular), f"{root}/model_comparison")
    append_table(metrics.select(F.current_timestamp().alias("ts"), F.col("model").alias("model_name"), "objective",
                                "length_group", "metric_name", "metric_value"), f"{root}/metric_history")
    return metrics
