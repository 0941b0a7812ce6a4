"""Training of the serving models from the history dump, materialised once per run.

The co-visitation matrices and the popularity table are used by several
recommenders in one plan; writing them to the shared folder cuts their
lineage, so each is computed once and a lost executor never recomputes the
pair join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import covisit
from sessionflow.operators.ranking import popular_items
from sessionflow.operators.recommend import CovisitModel
from sessionflow.operators.sequence import SequenceRecommender, load_weights
from sessionflow.sources.sinks import replace_table
from sessionflow.runtime import fresh_path
from sessionflow.tables import read_table, table_path


@dataclass
class ServingModels:
    covisit: CovisitModel
    popular: DataFrame
    sequence: SequenceRecommender | None


def train_covisit(flat: DataFrame, root: str) -> CovisitModel:
    """Write the three matrices (the clicks matrix with its exact numerator) under ``root``.

    The 24-hour pair join runs once: its per-edge sums are stored and both
    matrices that use them are ranked from the stored sums.
    """
    pairs = covisit.covisit_pairs(flat)
    sums = replace_table(covisit.pair_sums(pairs, covisit.ts_bounds(flat)), f"{root}/pair_sums")
    carts_orders, clicks = covisit.matrices_from_sums(sums)
    b2b = covisit.buy2buy_matrix(covisit.buy2buy_pairs(flat))
    return CovisitModel(
        carts_orders=replace_table(carts_orders, f"{root}/carts_orders_matrix"),
        buy2buy=replace_table(b2b, f"{root}/buy2buy_matrix"),
        clicks=replace_table(clicks, f"{root}/clicks_matrix"),
    )


def train_serving_models(spark: SparkSession, flat: DataFrame, data_dir: str | None = None,
                         root: str | None = None, with_sequence: bool = True) -> ServingModels:
    """Matrices and popularity from ``flat``; the sequence model from ``data_dir``'s tables."""
    root = root or fresh_path(spark, "models")
    model = train_covisit(flat, root)
    popular = replace_table(popular_items(flat, k=100), f"{root}/popular_items")
    sequence = None
    if with_sequence and data_dir is not None:
        weights = load_weights(read_table(spark, data_dir, "model_weights"))
        sequence = SequenceRecommender(table_path(data_dir, "item_vectors"), weights)
    return ServingModels(model, popular, sequence)
