"""Binary classification metrics over a scored table, optionally per group (e.g. model).

All take columns by name: ``label`` (1/0), ``score`` (probability) or ``pred`` (1/0).
Counts are conditional aggregates in one pass; curve and AUC work aggregates to
distinct scores first and ranks them with bucketed running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ranking import running_totals, unit_interval_bucket
from churnwise.session import materialize


def _cells(df: DataFrame, label: str, pred: str, by):
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(df: DataFrame, label: str, pred: str, by=()) -> DataFrame:
    """rows, accuracy, precision, recall and f1 of class 1; a zero denominator gives 0."""
    return _metrics(_cells(df, label, pred, by), list(by))


def _metrics(cells: DataFrame, by: list) -> DataFrame:
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    return cells.select(*by, F.col("rows").cast("bigint").alias("rows"),
                    _ratio(tp + tn, F.col("rows")).alias("accuracy"),
                    _ratio(tp, tp + fp).alias("precision"),
                    _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_matrix(df: DataFrame, label: str, pred: str, by=(), actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Counts of (actual, predicted), all four cells per group, zeros included."""
    by = list(by)
    c = _cells(df, label, pred, by)
    cells = F.array(
        F.struct(F.lit(0).cast("bigint").alias(actual), F.lit(0).cast("bigint").alias(predicted), F.col("tn").alias("rows")),
        F.struct(F.lit(0).cast("bigint").alias(actual), F.lit(1).cast("bigint").alias(predicted), F.col("fp").alias("rows")),
        F.struct(F.lit(1).cast("bigint").alias(actual), F.lit(0).cast("bigint").alias(predicted), F.col("fn").alias("rows")),
        F.struct(F.lit(1).cast("bigint").alias(actual), F.lit(1).cast("bigint").alias(predicted), F.col("tp").alias("rows")))
    return (c.select(*by, F.explode(cells).alias("_c"))
             .select(*by, f"_c.{actual}", f"_c.{predicted}", F.col("_c.rows").cast("bigint").alias("rows")))


def classification_report(df: DataFrame, label: str, pred: str, by=()) -> DataFrame:
    """Per-class precision/recall/f1/support plus accuracy, macro and weighted averages.

    Rows per group: entry '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    by = list(by)
    c = _cells(df, label, pred, by)
    tp, fp, tn, fn, n = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"), F.col("rows")
    p1, r1, f1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)
    null = F.lit(None).cast("double")

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n)

    entries = F.array(
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("accuracy", null, null, acc, n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        entry("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n))
    return c.select(*by, F.explode(entries).alias("_e")).select(*by, "_e.*")


def score_counts(df: DataFrame, label: str, score: str, by=()) -> DataFrame:
    """Positives and negatives per distinct score (and group), aggregated map-side first."""
    return df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))


def roc_auc(df: DataFrame, label: str, score: str, by=(), buckets: int = 1024) -> DataFrame:
    """Exact ROC AUC per group, ties counted half: positives, negatives, auc (null for one class).

    AUC = sum over distinct scores of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    Negatives below each score come from bucketed running sums over distinct scores.
    """
    return _auc(score_counts(df, label, score, by), score, list(by), buckets)


def _auc(counts: DataFrame, score: str, by: list, buckets: int = 1024) -> DataFrame:
    ranked = running_totals(counts, by, [F.col(score).asc()],
                            unit_interval_bucket(F.col(score), buckets), sums=["neg"])
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    agg = ranked.groupBy(*by).agg(F.sum("pos").cast("bigint").alias("positives"),
                                  F.sum("neg").cast("bigint").alias("negatives"),
                                  F.sum(contrib).alias("_num"))
    den = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*by, "positives", "negatives", F.when(den > 0, F.col("_num") / den).alias("auc"))


def compare_scores(df: DataFrame, label: str, score: str, by, threshold: float = 0.5) -> DataFrame:
    """All figures of ``classification_metrics`` and ``roc_auc`` per group, with one pass over the rows.

    The rows are reduced to positives and negatives per distinct score, from which
    everything else follows; class 1 is predicted above ``threshold``.
    """
    by = list(by)
    counts = materialize(score_counts(df, label, score, by), "score_counts")
    above = F.col(score) > threshold
    cells = {"tp": ("pos", above), "fp": ("neg", above), "tn": ("neg", ~above), "fn": ("pos", ~above)}
    summed = counts.groupBy(*by).agg(F.sum(F.col("pos") + F.col("neg")).alias("rows"), *[
        F.sum(F.when(side, F.col(column)).otherwise(0)).alias(name) for name, (column, side) in cells.items()])
    return _metrics(summed, by).join(_auc(counts, score, by), by)


def roc_curve(df: DataFrame, label: str, score: str, by=(), buckets: int = 1024) -> DataFrame:
    """ROC points per group: (0, 0), then one for each distinct threshold, descending.

    Between the first and the last threshold, points whose fp and tp both have zero second
    difference (collinear with their neighbours) are dropped. The origin is put in front
    afterwards and never causes that. Columns: point (0-based), threshold (null for the
    origin), fpr, tpr.
    """
    by = list(by)
    counts = score_counts(df, label, score, by)
    ranked = running_totals(counts, by, [F.col(score).desc()],
                            unit_interval_bucket(F.col(score), buckets, descending=True),
                            sums=["pos", "neg"], rank_col="_i")
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"),
                                     F.count(F.lit(1)).alias("_last"))
    pts = ranked.select(*by, "_i", F.col(score).cast("double").alias("threshold"),
                        F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp"))
    # The point table (one row per distinct score) is scanned three times below;
    # writing it once keeps the score aggregation from being recomputed.
    pts = materialize(pts, "roc_points")
    prev = pts.select(*by, (F.col("_i") + 1).alias("_i"), F.col("fp").alias("_fp_prev"), F.col("tp").alias("_tp_prev"))
    nxt = pts.select(*by, (F.col("_i") - 1).alias("_i"), F.col("fp").alias("_fp_next"), F.col("tp").alias("_tp_next"))
    full = (pts.join(prev, [*by, "_i"], "left").join(nxt, [*by, "_i"], "left")
               .join(totals, by, "inner") if by else
            pts.join(prev, ["_i"], "left").join(nxt, ["_i"], "left").crossJoin(totals))
    d2fp = F.col("_fp_prev") - 2 * F.col("fp") + F.col("_fp_next")
    d2tp = F.col("_tp_prev") - 2 * F.col("tp") + F.col("_tp_next")
    keep = (F.col("_i") == 1) | (F.col("_i") == F.col("_last")) | (d2fp != 0) | (d2tp != 0)
    kept = full.where(keep)
    numbered = running_totals(kept, by, [F.col("_i").asc()],
                              F.floor(F.col("_i") / F.lit(4096)), rank_col="_k")
    zero = F.lit(0).cast("long")
    origin = totals.select(*by, "_N", "_P", zero.alias("_k"), F.lit(None).cast("double").alias("threshold"),
                           zero.alias("fp"), zero.alias("tp"))
    return origin.unionByName(numbered.select(*origin.columns)).select(
        *by, F.col("_k").cast("bigint").alias("point"), "threshold",
        F.when(F.col("_N") > 0, F.col("fp") / F.col("_N")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("tpr"))
