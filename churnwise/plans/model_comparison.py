"""Retrain the churn model and hold it against the deployed ones, to decide on a replacement.

All models are judged on the same rows: a stratified 30% that the retrained model has not
seen. Its preprocessing and coefficients are saved together, in the layout of the deployed
models, so that the winner can be deployed as it was tested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import evaluation as E
from churnwise.operators import weights as W
from churnwise.plans.scoring_model import fit_on_split, load_model, save_model, training_rows
from churnwise.session import fresh_dir
from churnwise.sources.tables import score_weights, subscribers

RETRAINED = "retrained"


@dataclass
class Comparison:
    metrics: DataFrame      # one row per model, best ranking quality first by ``rank``
    split: DataFrame        # the rows, with ``split`` 'train' or 'test'
    output_dir: str         # holds ``model``, the retrained one, and ``comparison``


def compare_models(rows: DataFrame, deployed: DataFrame, output_dir: str) -> Comparison:
    """Fit on 70% of ``rows`` (as ``training_rows`` gives them) and judge every model on the rest.

    Every test row is scored by all models in one pass and reduced to counts per score. A
    category the retrained model has not seen adds nothing to its score.
    """
    spark = rows.sparkSession
    split, model = fit_on_split(rows)
    model.version = RETRAINED
    save_model(model, spark, f"{output_dir}/model")
    models = load_model(spark, f"{output_dir}/model") | W.load_models(deployed)
    scored = W.score_rows_with_models(split.where("split = 'test'"), models, ["ChurnFlag"], "model",
                                      inputs=lambda c: F.col(c).cast("double"))
    figures = E.compare_scores(scored, "ChurnFlag", "churn_probability", ["model"])
    best_first = Window.orderBy(F.desc_nulls_last("auc"), "model")      # one row per model
    metrics = figures.select("model", F.col("rows").alias("test_rows"), F.col("positives").alias("churners"),
                             "accuracy", "precision", "recall", "f1", F.col("auc").alias("roc_auc"),
                             F.row_number().over(best_first).cast("bigint").alias("rank"))
    metrics.coalesce(1).write.mode("error").parquet(f"{output_dir}/comparison")
    return Comparison(spark.read.parquet(f"{output_dir}/comparison"), split, output_dir)


def compare_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC of the retrained and all deployed models, ranked."""
    rows = training_rows(subscribers(spark, data_dir))
    return compare_models(rows, score_weights(spark, data_dir), fresh_dir(spark, "model_comparison")).metrics
