"""Named queries over the test export (``session_lines``) and the offline prediction file:
parsing, ground truth, recommendation for the exported sessions, and offline evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import evaluation, recommend, sequence
from sessionflow.operators.ranking import popular_items
from sessionflow.plans.common import history_events, table
from sessionflow.plans.models import train_serving_models
from sessionflow.sources import sessions as src
from sessionflow.sources.sinks import append_table, replace_table, table_root
from sessionflow.tables import table_path


def parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_sessions_jsonl(table(spark, data_dir, "session_lines"))


def read_sessions_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_export(spark, data_dir)


def jsonl_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return src.jsonl_to_parquet(parsed_export(spark, data_dir), table_root(spark, "test_sessions", out_dir))


def validate_session_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines with their reason, written as the quarantine table."""
    rejected = src.validate_session_lines(table(spark, data_dir, "session_lines"))
    return replace_table(rejected, table_root(spark, "rejected_session_lines", out_dir))


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_ground_truth(parsed_export(spark, data_dir))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_predictions(table(spark, data_dir, "offline_predictions"))


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.align_predictions(read_predictions(spark, data_dir), read_ground_truth(spark, data_dir))


def evaluate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate_sessions(align_predictions(spark, data_dir))


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate(evaluate_sessions(spark, data_dir))


def store_metric_run(metrics: DataFrame, root: str, model_name: str) -> DataFrame:
    """Append one evaluation run (one timestamp, one model name) to the metric history."""
    run = metrics.select(F.current_timestamp().alias("ts"), F.lit(model_name).alias("model_name"),
                         "metric_name", "metric_value")
    return append_table(run, root)


def metric_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   model_name: str = "offline_file", limit: int = 100) -> DataFrame:
    """Store this run's metrics and return the newest stored rows (ts desc, then metric name)."""
    from sessionflow.sources.sinks import read_all

    root = table_root(spark, "metric_history", out_dir)
    store_metric_run(evaluate(spark, data_dir), root, model_name)
    history = read_all(spark, root)
    return history.orderBy(F.col("ts").desc(), F.col("metric_name").asc()).limit(limit)


def offline_evaluation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           model_name: str = "offline_file") -> DataFrame:
    """Score the prediction file against the export and append the run to the metric history."""
    metrics = evaluate(spark, data_dir)
    stored = store_metric_run(metrics, table_root(spark, "metric_history", out_dir), model_name)
    return stored.select("metric_name", "metric_value")


def export_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.histories_from_truth(read_ground_truth(spark, data_dir))


def _models(spark: SparkSession, data_dir: str, with_sequence: bool = False):
    return train_serving_models(spark, history_events(spark, data_dir), data_dir, with_sequence=with_sequence)


def covisit_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    return recommend.covisit_recommend(export_histories(spark, data_dir), models.covisit)


def popular_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    popular = popular_items(history_events(spark, data_dir), k=100)
    return recommend.popular_recommend(export_histories(spark, data_dir), popular)


def cold_start_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir)
    hist = export_histories(spark, data_dir)
    cov = recommend.covisit_recommend(hist, models.covisit)
    return recommend.cold_start_recommend(hist, cov, models.popular)


def successor_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.successor_recommend(export_histories(spark, data_dir))


def prepare_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.prepare_sequences(export_histories(spark, data_dir))


def _weights(spark: SparkSession, data_dir: str):
    return sequence.load_weights(table(spark, data_dir, "model_weights"))


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.encode_sequences(export_histories(spark, data_dir), table_path(data_dir, "item_vectors"),
                                     _weights(spark, data_dir))


def score_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.sequence_top_k(export_histories(spark, data_dir), table_path(data_dir, "item_vectors"),
                                   _weights(spark, data_dir), k=20)


def sequence_multi_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = sequence.sequence_top_k(export_histories(spark, data_dir), table_path(data_dir, "item_vectors"),
                                     _weights(spark, data_dir), k=30)
    return sequence.sequence_multi_objective(ranked, k=20)


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    models = _models(spark, data_dir, with_sequence=True)
    return recommend.hybrid_recommend(export_histories(spark, data_dir), models.covisit, models.popular,
                                      models.sequence)
