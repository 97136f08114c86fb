"""Scoring with stored logistic-model coefficients.

A weights table has one row per (model_version, feature): the '(intercept)', numeric
features with the ``center`` and ``scale`` that standardise them, and indicator
features naming a ``source_column`` and ``level``. A fitted model is saved in the
same layout, so stored and freshly fitted models score through the same code.

The table has one row per model and feature, so it is read once on the driver and compiled into one Column
expression per model: a linear predictor of literals and map lookups that runs inside
whole-stage codegen with no join and no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import coerce_number
from churnwise.session import spread

INTERCEPT = "(intercept)"
WEIGHTS_COLUMNS = ["model_version", "feature", "source_column", "level", "center", "scale", "coefficient"]
# A saved model adds how its preprocessing fills nulls: fill_value for a numeric
# input, fill_level for a category (null in stored coefficient tables: no fill).
MODEL_COLUMNS = WEIGHTS_COLUMNS + ["fill_value", "fill_level"]


@dataclass
class LinearModel:
    """One model's coefficients, grouped for building a linear predictor."""

    version: str
    intercept: float = 0.0
    # Numeric features are the rows with a center; their input column is
    # source_column, or the feature name when that is missing.
    numeric: list = field(default_factory=list)      # (feature, source_column, center, scale, coef)
    indicators: dict = field(default_factory=dict)   # source_column -> {level: coef}
    order: list = field(default_factory=list)        # features in table order
    names: dict = field(default_factory=dict)        # (source_column, level) -> feature
    fill_values: dict = field(default_factory=dict)  # numeric source_column -> value for nulls
    fill_levels: dict = field(default_factory=dict)  # category source_column -> level for nulls


def load_models(weights: DataFrame) -> dict[str, LinearModel]:
    """Read a weights table, one row per model and feature, into per-version models."""
    cols = MODEL_COLUMNS if "fill_value" in weights.columns else WEIGHTS_COLUMNS
    rows = weights.select(*cols).collect()
    models: dict[str, LinearModel] = {}
    seen = set()
    for r in rows:
        key = (r["model_version"], r["feature"])
        if key in seen:
            continue
        seen.add(key)
        m = models.setdefault(r["model_version"], LinearModel(r["model_version"]))
        m.order.append(r["feature"])
        if "fill_value" in cols and r["source_column"] is not None:
            if r["fill_value"] is not None:
                m.fill_values[r["source_column"]] = float(r["fill_value"])
            if r["fill_level"] is not None:
                m.fill_levels[r["source_column"]] = r["fill_level"]
        if r["feature"] == INTERCEPT:
            m.intercept = float(r["coefficient"])
        elif r["level"] is None and r["center"] is not None:
            m.numeric.append((r["feature"], r["source_column"] or r["feature"], float(r["center"]),
                              float(r["scale"]) if r["scale"] not in (None, 0.0) else 1.0,
                              float(r["coefficient"])))
        elif r["source_column"] is not None and r["level"] is not None:
            # An indicator without a column or a level can match no value.
            m.indicators.setdefault(r["source_column"], {})[r["level"]] = float(r["coefficient"])
            m.names[r["source_column"], r["level"]] = r["feature"]
    return models


def numeric_input(name: str) -> Column:
    """The model input for a numeric column: TotalCharges is coerced from text."""
    if name == "TotalCharges":
        return coerce_number(F.col(name))
    return F.col(name).cast("double")


def linear_predictor(model: LinearModel, inputs=numeric_input) -> Column:
    """z = intercept + sum coef * (x - center) / scale + sum of matching indicator coefs.

    Null when any numeric input is null; a null or unlisted category adds nothing.
    """
    z = F.lit(model.intercept)
    for _, src, center, scale, coef in model.numeric:
        x = inputs(src)
        if src in model.fill_values:
            x = F.coalesce(x, F.lit(model.fill_values[src]))
        z = z + F.lit(coef) * (x - F.lit(center)) / F.lit(scale)
    for src, levels in model.indicators.items():
        lookup = F.create_map(*[x for lv, c in levels.items() for x in (F.lit(lv), F.lit(c))])
        text = F.col(src).cast("string")
        if src in model.fill_levels:
            text = F.coalesce(text, F.lit(model.fill_levels[src]))
        z = z + F.coalesce(F.try_element_at(lookup, text), F.lit(0.0))
    return z


def strongest_contributions(model: LinearModel, k: int, inputs=numeric_input) -> Column:
    """The ``k`` strongest features of a row's score, as structs (drop, feature).

    ``drop`` is the contribution's negative, so the structs sort from the strongest,
    equal ones by feature name. Where fewer than ``k`` features raise the score, others
    follow, whose ``drop`` is not negative.
    """
    def term(value: Column, feature: str) -> Column:
        return F.struct((-value).alias("drop"), F.lit(feature).alias("feature"))

    none = F.lit(0.0)
    terms = [term(F.coalesce(F.lit(coef) * (inputs(src) - F.lit(center)) / F.lit(scale), none), feature)
             for feature, src, center, scale, coef in model.numeric]
    for src, levels in model.indicators.items():
        lookup = F.create_map(*[x for level, coef in levels.items()
                                for x in (F.lit(level), term(F.lit(coef), model.names[src, level]))])
        terms.append(F.coalesce(F.try_element_at(lookup, F.col(src).cast("string")), term(none, "")))
    return F.slice(F.sort_array(F.array(*terms)), 1, k)


def probability(z: Column) -> Column:
    """Logistic function 1 / (1 + e^-z), computed stably for large |z|."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))


def score_rows_with_models(df: DataFrame, models: dict[str, LinearModel], keep,
                           version_col: str = "model_version", inputs=numeric_input) -> DataFrame:
    """Pair every row with every model and add ``churn_probability``.

    Rows meet models through ``posexplode`` over the (bounded) version list, so no join
    is planned. Per input column, the coefficients of all models sit in one literal
    array (numeric inputs) or one map from level to such an array (categories); a row
    picks its model's entry by position, so the projection stays small however many
    models there are and no per-row keys are built.
    """
    versions = list(models)
    numeric_sources = sorted({src for m in models.values() for _, src, _, _, _ in m.numeric})
    cat_sources = sorted({src for m in models.values() for src in m.indicators})
    # Inputs are prepared once per row, before each row is repeated per model.
    prepared = df.select(*keep, *[inputs(src).alias(f"_x{i}") for i, src in enumerate(numeric_sources)],
                         *[F.col(src).cast("string").alias(f"_t{j}") for j, src in enumerate(cat_sources)])
    paired = spread(prepared).select("*", F.posexplode(F.array(*[F.lit(v) for v in versions]))
                                     .alias("_m", version_col))
    idx = F.col("_m") + 1

    def pick(values):
        return F.element_at(F.array(*[F.lit(v).cast("double") for v in values]), idx)

    z = pick([models[v].intercept for v in versions])
    for i, src in enumerate(numeric_sources):
        per = []
        for v in versions:
            hit = [(coef, center, scale) for _, s_, center, scale, coef in models[v].numeric if s_ == src]
            per.append(hit[0] if hit else None)
        coef = pick([p[0] if p else None for p in per])
        center = pick([p[1] if p else None for p in per])
        scale = pick([p[2] if p else None for p in per])
        fill = pick([models[v].fill_values.get(src) for v in versions])
        x = F.coalesce(F.col(f"_x{i}"), fill)
        z = z + F.when(coef.isNull(), F.lit(0.0)).otherwise(coef * (x - center) / scale)
    for j, src in enumerate(cat_sources):
        levels = sorted({lv for v in versions for lv in models[v].indicators.get(src, {})})
        lookup = F.create_map(*[x for lv in levels for x in (
            F.lit(lv), F.array(*[F.lit(models[v].indicators.get(src, {}).get(lv, 0.0)).cast("double")
                                 for v in versions]))])
        text = F.col(f"_t{j}")
        fills = [models[v].fill_levels.get(src) for v in versions]
        if any(f is not None for f in fills):
            text = F.coalesce(text, F.element_at(F.array(*[F.lit(f).cast("string") for f in fills]), idx))
        z = z + F.coalesce(F.element_at(F.try_element_at(lookup, text), idx), F.lit(0.0))
    return paired.select(*keep, version_col, probability(z).alias("churn_probability"))


def ranked_features(weights: DataFrame) -> DataFrame:
    """Features of each model (intercept left out) ranked by absolute coefficient, ties by name.

    The window partitions by model over the bounded weights table.
    """
    w = Window.partitionBy("model_version").orderBy(F.col("abs_coeff").desc(), F.col("feature").asc())
    base = (weights.where(F.col("feature") != INTERCEPT)
                   .dropDuplicates(["model_version", "feature"])
                   .select("model_version", "feature", "coefficient",
                           F.abs("coefficient").alias("abs_coeff")))
    return base.withColumn("rank", F.row_number().over(w).cast("bigint"))



def model_table(spark, version: str, spec, theta, centers=None, scales=None) -> DataFrame:
    """A fitted model in the weights layout plus its null fills: one row per feature.

    ``theta`` is (intercept, numeric coefficients, indicator coefficients) in the
    order of ``spec.slots()``; ``centers``/``scales`` default to the spec's own.
    """
    centers = centers if centers is not None else [spec.centers[c] for c in spec.numeric]
    scales = scales if scales is not None else [spec.scales[c] for c in spec.numeric]
    rows = [(version, INTERCEPT, None, None, None, None, float(theta[0]), None, None)]
    for i, (feature, src, level) in enumerate(spec.slots()):
        coef = float(theta[i + 1])
        if level is None:
            k = spec.numeric.index(src)
            rows.append((version, feature, src, None, float(centers[k]), float(scales[k]), coef,
                         spec.fills.get(src), None))
        else:
            rows.append((version, feature, src, level, None, None, coef, None, spec.null_level))
    schema = ("model_version string, feature string, source_column string, level string, center double, "
              "scale double, coefficient double, fill_value double, fill_level string")
    return spark.createDataFrame(rows, schema)
