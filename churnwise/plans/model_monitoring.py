"""Monitoring of deployed churn models from their stored scores and coefficients.

Stored scores are delivered at least once: copies share a score_id and count once.
Observed outcomes are compared case-insensitively ('yes' / 'no'); other values and
rows without a probability or an outcome are left out of the evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import coerce_number, label_strict, positive_ratio, utc_month
from churnwise.operators import evaluation as E
from churnwise.operators import weights as W
from churnwise.operators.changes import latest_per_key
from churnwise.operators.quantiles import exact_quantile_scalars
from churnwise.operators.skew import join_splitting_hot_keys
from churnwise.operators.value import flag_above
from churnwise.session import fresh_dir
from churnwise.sources.csv_files import write_csv
from churnwise.sources.tables import churn_scores, score_weights, subscribers

DEFAULT_VERSION = "lr-2024.10-bal"
RISK = 0.6
DECISION = 0.5


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_scores(spark, data_dir).dropDuplicates(["score_id"])


def labelled_scores(scores: DataFrame) -> DataFrame:
    """Scores with a probability and a yes/no outcome: adds label and predicted (> 0.5)."""
    obs = F.lower(F.col("observed_churn"))
    label = F.when(obs == "yes", F.lit(1)).when(obs == "no", F.lit(0)).cast("bigint")
    return (scores.where(F.col("churn_probability").isNotNull() & F.col("observed_churn").isNotNull())
                  .withColumn("label", label).where(F.col("label").isNotNull())
                  .withColumn("predicted", (F.col("churn_probability") > DECISION).cast("bigint")))


def _labelled(spark, data_dir):
    return labelled_scores(distinct_scores(spark, data_dir).select(
        "score_id", "model_version", "scored_at", "churn_probability", "observed_churn"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each model version."""
    return E.classification_metrics(_labelled(spark, data_dir), "label", "predicted", ["model_version"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted counts per model version, all four cells."""
    return E.confusion_matrix(_labelled(spark, data_dir), "label", "predicted", ["model_version"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model version."""
    return E.classification_report(_labelled(spark, data_dir), "label", "predicted", ["model_version"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model version (ties count half)."""
    return E.roc_auc(_labelled(spark, data_dir), "label", "churn_probability", ["model_version"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model version with collinear interior points removed."""
    return E.roc_curve(_labelled(spark, data_dir), "label", "churn_probability", ["model_version"])


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per model version and UTC month of scoring."""
    df = _labelled(spark, data_dir).withColumn("month", utc_month("scored_at", spark))
    return E.roc_auc(df, "label", "churn_probability", ["model_version", "month"])


def high_risk_flags(spark: SparkSession, data_dir: str, risk: float = RISK) -> DataFrame:
    """Every distinct score flagged when its probability is strictly above ``risk``."""
    df = distinct_scores(spark, data_dir)
    return df.select("score_id", "customerID", "model_version", "churn_probability",
                     flag_above("churn_probability", risk).alias("is_high_risk"))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (customer, model version)'s latest non-null score and its number of scores."""
    df = distinct_scores(spark, data_dir).where(F.col("churn_probability").isNotNull())
    agg = (df.groupBy("customerID", "model_version")
             .agg(F.max(F.struct("scored_at", "score_id", "churn_probability")).alias("_l"),
                  F.count(F.lit(1)).cast("bigint").alias("scores")))
    return agg.select("customerID", "model_version", "_l.score_id", "_l.scored_at", "_l.churn_probability",
                      "scores")


def score_drift_by_month(spark: SparkSession, data_dir: str, risk: float = RISK) -> DataFrame:
    """Per model version and UTC month: scores, mean, high-risk share, observed churn rate."""
    df = distinct_scores(spark, data_dir).where(F.col("churn_probability").isNotNull())
    obs = F.lower(F.col("observed_churn"))
    agg = (df.withColumn("month", utc_month("scored_at", spark))
             .groupBy("model_version", "month")
             .agg(F.count(F.lit(1)).cast("bigint").alias("scores"),
                  F.avg("churn_probability").alias("mean_probability"),
                  F.avg((F.col("churn_probability") > risk).cast("double")).alias("high_risk_share"),
                  F.count_if(obs.isin("yes", "no")).cast("bigint").alias("labelled"),
                  F.count_if(obs == "yes").alias("_yes")))
    return agg.select("model_version", "month", "scores", "mean_probability", "high_risk_share", "labelled",
                      F.when(F.col("labelled") > 0, F.col("_yes") / F.col("labelled")).alias("observed_churn_rate"))


# --- stored coefficients -----------------------------------------------------------

def feature_importance_from_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's features ranked by absolute coefficient (standardised units)."""
    return W.ranked_features(score_weights(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k strongest features of each model version."""
    ranked = W.ranked_features(score_weights(spark, data_dir))
    return ranked.where(F.col("rank") <= k).select("model_version", "rank", "feature", "coefficient")


def score_subscribers_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row scored by every stored model: probability and prediction.

    Each row meets each model through an ``explode`` over the model versions
    (bounded by the weights table); scoring is then a narrow projection of map
    lookups and arithmetic, with no join and no shuffle.
    """
    models = W.load_models(score_weights(spark, data_dir))
    scored = W.score_rows_with_models(subscribers(spark, data_dir), models, ["customerID"])
    return scored.withColumn("predicted_churn", F.when(F.col("churn_probability").isNotNull(),
                                                       (F.col("churn_probability") > DECISION).cast("bigint")))


def explain_high_risk(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, risk: float = RISK,
                      reasons: int = 3) -> DataFrame:
    """Why each high-risk subscriber is at risk: the features that raise the model's score most."""
    model = W.load_models(score_weights(spark, data_dir).where(F.col("model_version") == version))[version]
    numbers = {src: f"number_{i}" for i, (_, src, *_) in enumerate(model.numeric)}
    prepared = subscribers(spark, data_dir).select("*", *[W.numeric_input(src).alias(n) for src, n in numbers.items()])

    def number(src: str):
        return F.col(numbers[src])

    scored = prepared.withColumn("churn_probability", W.probability(W.linear_predictor(model, number)))
    # The risk is tested here: a filter would move below the score and compute it again for each use.
    high = F.when(F.col("churn_probability") > risk, W.strongest_contributions(model, reasons, number))
    ranked = scored.select("customerID", "churn_probability", F.posexplode(high)).where(F.col("col.drop") < 0)
    return ranked.select("customerID", "churn_probability", (F.col("pos") + 1).cast("bigint").alias("rank"),
                         "col.feature", (-F.col("col.drop")).alias("contribution"))


# --- value at risk ---------------------------------------------------------------------

def latest_version_scores(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    """Each customer's latest non-null score of one model version."""
    df = (distinct_scores(spark, data_dir)
          .where((F.col("model_version") == version) & F.col("churn_probability").isNotNull())
          .select("customerID", "scored_at", "score_id", "churn_probability"))
    return latest_per_key(df, "customerID", ["scored_at", "score_id"], ["churn_probability"])


def _valued_subscribers(spark, data_dir):
    subs = subscribers(spark, data_dir).select(
        "customerID", "MonthlyCharges", "Contract", "Churn", coerce_number("TotalCharges").alias("total_charges"))
    kept = subs.where(F.col("total_charges").isNotNull())
    (thr,) = exact_quantile_scalars(kept, "total_charges", [0.75])
    return kept.withColumn("threshold", F.lit(thr).cast("double"))


def high_value_at_risk_list(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                            risk: float = RISK) -> DataFrame:
    kept = _valued_subscribers(spark, data_dir)
    high = kept.where(F.col("total_charges") >= F.col("threshold"))
    scored = join_splitting_hot_keys(high, latest_version_scores(spark, data_dir, version), "customerID", "inner")
    return (scored.where(F.col("churn_probability") > risk)
                  .select("customerID", "total_charges", "MonthlyCharges", "Contract", "churn_probability",
                          "scored_at"))


def high_value_at_risk_from_scores(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                                   risk: float = RISK, csv_dir: str | None = None) -> DataFrame:
    """Top-quartile-value subscribers whose latest score of ``version`` is above ``risk``.

    The list is also written as a headed CSV (under the work folder unless ``csv_dir``).
    """
    out = high_value_at_risk_list(spark, data_dir, version, risk)
    target = csv_dir or fresh_dir(spark, "high_value_at_risk_csv")
    write_csv(out, target)
    return out


def at_risk_value_by_contract(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION,
                              risk: float = RISK) -> DataFrame:
    """Per contract: customers, scored, at risk, high value at risk, and segment LTV."""
    kept = _valued_subscribers(spark, data_dir).withColumn("ChurnFlag", label_strict("Churn"))
    latest = latest_version_scores(spark, data_dir, version).select("customerID", "churn_probability")
    joined = join_splitting_hot_keys(kept, latest, "customerID", "left")
    scored = F.col("churn_probability").isNotNull()
    at_risk = scored & (F.col("churn_probability") > risk)
    agg = (joined.where(F.col("Contract").isNotNull()).groupBy("Contract")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                      F.count_if(scored).cast("bigint").alias("scored"),
                      F.count_if(at_risk).cast("bigint").alias("at_risk"),
                      F.count_if(at_risk & (F.col("total_charges") >= F.col("threshold"))).cast("bigint")
                      .alias("high_value_at_risk"),
                      F.avg("MonthlyCharges").alias("_arpu"),
                      F.avg(F.col("ChurnFlag").cast("double")).alias("_rate")))
    return agg.select("Contract", "customers", "scored", "at_risk", "high_value_at_risk",
                      positive_ratio("_arpu", "_rate").alias("segment_ltv"))

