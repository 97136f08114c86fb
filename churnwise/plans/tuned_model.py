"""The tuned churn model: class-balanced logistic regression chosen by cross-validation.

Preparation, in order: TotalCharges becomes a number and takes the exact median of
all rows; exact repeats are removed; the label is 1 when the lower-cased Churn is
'yes', else 0; the numeric inputs take their medians; the six categorical inputs
take 'Unknown' for null. A stratified 25% test part is held out; the rest is split
into three stratified folds. Four candidates (C 0.1 or 1, L1 or L2, intercept
penalised, rows weighted n / (2 n_class)) are fitted on every fold in the same
Spark passes and ranked by mean held-out ROC AUC; the best is refitted on the whole
training part, evaluated on the test part and saved.

``tune_and_evaluate`` makes a new run and publishes its model and reports together, under a
key of the input's files and the search's parameters. The other reports read the last run
with the same key, and make one only if there is none.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.functions import label_lenient
from churnwise.operators import evaluation as E
from churnwise.operators import features as FT
from churnwise.operators import logistic as LR
from churnwise.operators import weights as W
from churnwise.operators.cleaning import column_medians, drop_duplicate_rows, fill_category
from churnwise.operators.sampling import class_counts, stratified_folds, stratified_split
from churnwise.plans.segmentation import with_median_total
from churnwise.session import materialize, spread, work_dir
from churnwise.sources.tables import subscribers, table_path
from churnwise.sources.versioned import Release, read_current

NUMERIC = S.TUNED_NUMERIC
CATEGORICAL = S.TUNED_CATEGORICAL
CANDIDATES = [(0.1, "l1"), (0.1, "l2"), (1.0, "l1"), (1.0, "l2")]
TEST_SIZE = 0.25
FOLDS = 3
SEED = 42
#: Part of a run's key. A change to the preparation, the fits or the reports gets a new
#: number, so that runs of earlier code are not taken for current ones.
RUN_FORMAT = 1


def prepared_with_fills(df: DataFrame) -> tuple[DataFrame, dict]:
    """Median-filled, de-duplicated rows with label ``y`` and filled model inputs.

    Also returns the numeric fill values (the exact medians), which a saved model
    keeps so that it fills new rows the same way.
    """
    dedup = drop_duplicate_rows(with_median_total(df))
    labelled = materialize(dedup.select("customerID", label_lenient("Churn").alias("y"), *NUMERIC, *CATEGORICAL),
                           "prepared_rows")
    med = column_medians(labelled, NUMERIC)
    fills = {c: (float(med[c]) if med[c] is not None else 0.0) for c in NUMERIC}
    filled = labelled.select("customerID", "y", *[
        F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) for c in NUMERIC], *CATEGORICAL)
    return fill_category(filled, CATEGORICAL, "Unknown"), fills


def prepared_rows(df: DataFrame) -> DataFrame:
    """Median-filled, de-duplicated rows with label ``y`` and filled model inputs."""
    return prepared_with_fills(df)[0]


def balanced_class_weights(counts: dict) -> dict:
    """n / (2 n_c) for each class present."""
    n = sum(counts.values())
    return {c: n / (2.0 * nc) for c, nc in counts.items()}


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows and the balancing weight n / (2 n_label)."""
    rows = prepared_rows(subscribers(spark, data_dir))
    counts = rows.groupBy("y").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
                  .select(F.col("y").cast("bigint").alias("label"), F.col("rows").cast("bigint"),
                          (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("weight")))


def _weights(counts: dict) -> dict:
    w = balanced_class_weights(counts)
    return {0: w.get(0, 1.0), 1: w.get(1, 1.0)}


def _spec_arrays(spec: FT.FeatureSpec):
    return (np.array([spec.centers[c] for c in spec.numeric]), np.array([spec.scales[c] for c in spec.numeric]))


def _tasks(spec, counts, holdout=None, centers=None, scales=None, candidates=CANDIDATES):
    centers = centers if centers is not None else _spec_arrays(spec)[0]
    scales = scales if scales is not None else _spec_arrays(spec)[1]
    return [LR.LogisticTask((c, pen, holdout), C=c, penalty=pen, penalize_intercept=True, holdout=holdout,
                            class_weight=_weights(counts), centers=centers, scales=scales)
            for c, pen in candidates]


def fit_candidates(rows: DataFrame, candidates=CANDIDATES):
    """Fit every candidate on all of ``rows``; returns (spec, fitted tasks)."""
    spark = rows.sparkSession
    work_dir(spark)
    spec = FT.learn_spec(rows, NUMERIC, CATEGORICAL, null_level=None)
    design = materialize(spread(LR.design_frame(rows, spec, "y")), "design")
    tasks = _tasks(spec, class_counts(rows, "y"), candidates=candidates)
    LR.fit_logistic_tasks(design, LR.spec_sizes(spec), tasks)
    return spec, tasks


def fit_logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the four class-balanced candidates fitted on all prepared rows."""
    spec, tasks = fit_candidates(prepared_rows(subscribers(spark, data_dir)))
    out = []
    for t in tasks:
        for feature, coef in LR.coefficient_rows(spec, t.theta):
            out.append((float(t.C), t.penalty, feature, coef))
    return spark.createDataFrame(out, "c double, penalty string, feature string, coefficient double")


def _fold_scaling(train: DataFrame, folds: int):
    """Per held-out fold, the mean and population sigma of each input over the other folds.

    One aggregate gives (n, mean, M2) per fold; folds are combined with the parallel
    variance formula, so no fold's rows are scanned twice.
    """
    aggs = []
    for i, c in enumerate(NUMERIC):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    per_fold = {r["fold"]: r for r in train.groupBy("fold").agg(*aggs).collect()}
    out = {}
    for h in range(folds):
        centers, scales = [], []
        for i, _ in enumerate(NUMERIC):
            n, mean, m2 = 0, 0.0, 0.0
            for f, r in per_fold.items():
                if f == h or not r[f"n{i}"]:
                    continue
                nb, mb, m2b = r[f"n{i}"], r[f"m{i}"], (r[f"v{i}"] or 0.0) * r[f"n{i}"]
                delta = mb - mean
                tot = n + nb
                mean = mean + delta * nb / tot
                m2 = m2 + m2b + delta * delta * n * nb / tot
                n = tot
            sd = (m2 / n) ** 0.5 if n else 0.0
            centers.append(mean)
            scales.append(sd if sd > 0 else 1.0)
        out[h] = (np.array(centers), np.array(scales))
    return out


@dataclass
class SearchResult:
    candidates: DataFrame          # c, penalty, mean_auc, rank, is_best
    best: tuple                    # (c, penalty)
    spec: FT.FeatureSpec           # preprocessing learned on the whole training part
    theta: np.ndarray              # refitted coefficients
    split: DataFrame               # prepared rows with 'split'


def grid_search(rows: DataFrame, candidates=CANDIDATES, folds: int = FOLDS, seed: int = SEED,
                test_size: float = TEST_SIZE) -> SearchResult:
    """Cross-validated search over ``candidates`` on the training part, then the refit."""
    spark = rows.sparkSession
    work_dir(spark)
    split = materialize(stratified_split(rows, "y", test_size, seed), "split")
    train = materialize(stratified_folds(split.where(F.col("split") == "train").drop("split"), "y", folds, seed),
                        "folds")
    union_spec = FT.learn_spec(train, NUMERIC, CATEGORICAL, null_level=None)
    scaling = _fold_scaling(train, folds)
    fold_counts = {(r["fold"], r["y"]): r["n"] for r in
                   train.groupBy("fold", "y").agg(F.count(F.lit(1)).alias("n")).collect()}
    tasks = []
    for h in range(folds):
        counts = {}
        for (f, y), n in fold_counts.items():
            if f != h:
                counts[y] = counts.get(y, 0) + n
        tasks += _tasks(union_spec, counts, holdout=h, centers=scaling[h][0], scales=scaling[h][1],
                        candidates=candidates)
    design = materialize(spread(LR.design_frame(train, union_spec, "y", "fold")), "design")
    LR.fit_logistic_tasks(design, LR.spec_sizes(union_spec), tasks)

    # Score each held-out fold with the models that did not see it, all candidates at once.
    held = LR.predict_held_out(design, LR.spec_sizes(union_spec), tasks)
    cand_of = {i: candidates.index((t.key[0], t.key[1])) for i, t in enumerate(tasks)}
    cand_map = F.create_map(*[x for i, k in cand_of.items() for x in (F.lit(i), F.lit(k))])
    held = held.withColumn("cand", F.element_at(cand_map, F.col("m")))
    aucs = E.roc_auc(held, "y", "p", ["cand", "fold"])
    means = {r["cand"]: r["mean_auc"] for r in
             aucs.groupBy("cand").agg(F.avg("auc").alias("mean_auc")).collect()}
    table = [(float(c), pen, means.get(k), k) for k, (c, pen) in enumerate(candidates)]
    ranked = sorted(table, key=lambda r: (-(r[2] if r[2] is not None else float("-inf")), r[3]))
    rank_of = {r[3]: i + 1 for i, r in enumerate(ranked)}
    cand_df = spark.createDataFrame(
        [(c, pen, auc, rank_of[k], rank_of[k] == 1) for c, pen, auc, k in table],
        "c double, penalty string, mean_auc double, rank bigint, is_best boolean")
    best = candidates[ranked[0][3]]

    # Refit the winner on the whole training part, whose preprocessing the design frame has.
    refit = _tasks(union_spec, class_counts(train, "y"), candidates=[best])
    LR.fit_logistic_tasks(design, LR.spec_sizes(union_spec), refit)
    return SearchResult(cand_df, best, union_spec, refit[0].theta, split)


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold ROC AUC, rank and winner of each candidate (the winner is refitted)."""
    return grid_search(prepared_rows(subscribers(spark, data_dir))).candidates


def run_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the runs on the present subscriber files with the present parameters.

    Files are told apart by path, length and time of change; their contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path(data_dir, "subscribers"))
             .agg(F.count("path").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files"))
             .first())
    parts = [RUN_FORMAT, files["n"], files["files"], NUMERIC, CATEGORICAL, CANDIDATES, TEST_SIZE, FOLDS, SEED]
    return work_dir(spark, "tuned_runs", hashlib.sha256(repr(parts).encode()).hexdigest()[:32])


def publish_run(spark: SparkSession, data_dir: str) -> str:
    """Search, refit, evaluate on the held-out test rows and publish the run; returns its folder.

    Its tables are ``model``, ``test_scores``, ``candidates``, ``metrics``,
    ``confusion_matrix``, ``classification_report`` and ``roc_curve``.
    """
    root = run_root(spark, data_dir)  # before the rows are read, so that later files get another key
    rows, fills = prepared_with_fills(subscribers(spark, data_dir))
    res = grid_search(rows)
    spec = res.spec
    spec.fills = dict(fills)
    spec.null_level = "Unknown"
    release = Release(spark, root)
    table = release.write(W.model_table(spark, "tuned", spec, res.theta).coalesce(1), "model")
    model = W.load_models(table)["tuned"]
    prob = W.probability(W.linear_predictor(model, inputs=lambda col: F.col(col).cast("double")))
    test = release.write(res.split.where(F.col("split") == "test")
                         .select("y", prob.alias("p"))
                         .withColumn("pred", (F.col("p") > 0.5).cast("bigint")), "test_scores")
    c, pen = res.best
    figures = {"accuracy": "accuracy", "precision": "precision", "recall": "recall", "f1": "f1", "roc_auc": "auc"}
    metrics = (E.classification_metrics(test, "y", "pred").crossJoin(E.roc_auc(test, "y", "p").select("auc"))
               .select(F.explode(F.array(
                   *[F.struct(F.lit(name).alias("metric"), F.col(col).alias("value")) for name, col in figures.items()],
                   F.struct(F.lit("best_c").alias("metric"), F.lit(float(c)).alias("value")),
                   F.struct(F.lit("best_is_l1").alias("metric"), F.lit(1.0 if pen == "l1" else 0.0).alias("value")))).alias("_m"))
               .select("_m.metric", "_m.value"))
    for name, report in (("candidates", res.candidates), ("metrics", metrics),
                         ("confusion_matrix", E.confusion_matrix(test, "y", "pred")),
                         ("classification_report", E.classification_report(test, "y", "pred")),
                         ("roc_curve", E.roc_curve(test, "y", "p"))):
        release.write(report.coalesce(1), name)
    release.commit()
    return root


def run_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the last run on this input with these parameters; without one, the run is made first."""
    try:
        return read_current(spark, run_root(spark, data_dir), name)
    except FileNotFoundError:
        return read_current(spark, publish_run(spark, data_dir), name)


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make a new run: held-out accuracy, precision, recall, F1, ROC AUC and the chosen C and penalty."""
    return read_current(spark, publish_run(spark, data_dir), "metrics")


def tuned_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted churn of the tuned model on its held-out rows."""
    return run_table(spark, data_dir, "confusion_matrix")


def tuned_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the tuned model on its held-out rows."""
    return run_table(spark, data_dir, "classification_report")


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the tuned model on its held-out rows."""
    return run_table(spark, data_dir, "roc_curve")
