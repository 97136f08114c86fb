"""Model inputs: standardised numerics and one indicator per category level.

Feature learning (means, population standard deviations, category levels) runs on
the training rows only, as Spark aggregates; the learned state is small (one number
pair per numeric column, one entry per level) and lives on the driver as a
``FeatureSpec``. Every level of a column is kept, so leave identifier-like
columns out.

For fitting, rows are turned into a compact design frame: the numeric inputs as
doubles and, per categorical column, the 0-based index of the row's level (-1 when
unseen). The one-hot expansion happens inside the solver's vectorised NumPy code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_LEVEL = "nan"


@dataclass
class FeatureSpec:
    """Ordered model inputs and their learned preprocessing state."""

    numeric: list                     # numeric column names, in feature order
    categorical: list                 # categorical column names, in feature order
    centers: dict = field(default_factory=dict)
    scales: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)      # column -> sorted list of levels
    null_level: str | None = NULL_LEVEL             # level name given to nulls (None: nulls match nothing)
    fills: dict = field(default_factory=dict)       # numeric column -> value used for nulls

    def names(self) -> list[str]:
        """Feature names in vector order: numerics, then '<column>_<level>'."""
        return list(self.numeric) + [f"{c}_{lv}" for c in self.categorical for lv in self.levels[c]]

    def slots(self) -> list[tuple]:
        """(feature, source_column, level) per vector slot; level is None for numerics."""
        out = [(c, c, None) for c in self.numeric]
        out += [(f"{c}_{lv}", c, lv) for c in self.categorical for lv in self.levels[c]]
        return out

    def offsets(self) -> list[int]:
        """Start slot of each categorical block."""
        out, at = [], len(self.numeric)
        for c in self.categorical:
            out.append(at)
            at += len(self.levels[c])
        return out

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(len(self.levels[c]) for c in self.categorical)


def category_text(c: str, null_level: str | None) -> Column:
    """The category as text; null becomes ``null_level`` (or stays null)."""
    text = F.col(c).cast("string")
    return F.coalesce(text, F.lit(null_level)) if null_level is not None else text


def learn_levels(train: DataFrame, cols, null_level: str | None = NULL_LEVEL) -> dict:
    """Distinct levels per column over the training rows, sorted by code point, one pass.

    With a ``null_level`` the null level is sorted last, as missing values are.
    """
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s"))
    distinct = stacked.select("s.c", "s.v").distinct()
    rows = distinct.collect()
    levels = {c: set() for c in cols}
    has_null = {c: False for c in cols}
    for r in rows:
        if r["v"] is None:
            has_null[r["c"]] = True
        else:
            levels[r["c"]].add(r["v"])
    out = {}
    for c in cols:
        ordered = sorted(levels[c], key=lambda s: s.encode("utf-8"))
        if has_null[c] and null_level is not None:
            ordered = [lv for lv in ordered if lv != null_level] + [null_level]
        out[c] = ordered
    return out


def learn_scaling(train: DataFrame, cols) -> tuple[dict, dict]:
    """Mean and population standard deviation per column (a zero deviation scales by 1)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).collect()[0]
    centers, scales = {}, {}
    for i, c in enumerate(cols):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        centers[c] = float(mean) if mean is not None else 0.0
        scales[c] = float(sd) if sd not in (None, 0.0) and not math.isnan(sd) else 1.0
    return centers, scales


def learn_spec(train: DataFrame, numeric, categorical, null_level: str | None = NULL_LEVEL) -> FeatureSpec:
    """Fit the scaler and the level lists on ``train``."""
    centers, scales = learn_scaling(train, numeric)
    levels = learn_levels(train, categorical, null_level)
    return FeatureSpec(list(numeric), list(categorical), centers, scales, levels, null_level)


def level_index(c: str, levels, null_level: str | None) -> Column:
    """0-based index of the row's level in ``levels``; -1 when unseen."""
    if not levels:
        return F.lit(-1)
    lookup = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return F.coalesce(F.try_element_at(lookup, category_text(c, null_level)), F.lit(-1)).cast("int")


def design_columns(spec: FeatureSpec) -> list[Column]:
    """Numeric inputs (``n<i>``, raw doubles) and level indexes (``c<j>``) for the solver."""
    cols = [F.col(c).cast("double").alias(f"n{i}") for i, c in enumerate(spec.numeric)]
    cols += [level_index(c, spec.levels[c], spec.null_level).alias(f"c{j}")
             for j, c in enumerate(spec.categorical)]
    return cols


def standardized(spec: FeatureSpec, prefix: str = "", suffix: str = "_z") -> list[Column]:
    """(x - mean) / sigma for each numeric column; null stays null."""
    return [((F.col(c).cast("double") - F.lit(spec.centers[c])) / F.lit(spec.scales[c])).alias(prefix + c + suffix)
            for c in spec.numeric]


def dummy_columns(df: DataFrame, cols) -> tuple[DataFrame, list[str]]:
    """Boolean '<col>_<level>' indicators for each text column, first sorted level dropped.

    A null value is false in every indicator of its column. Names that would clash
    (Spark resolves names case-insensitively) get a numeric suffix.
    """
    levels = learn_levels(df, cols, null_level=None)
    out, names, seen = [], [], set()
    for c in cols:
        for lv in levels[c][1:]:
            name = f"{c}_{lv}"
            base, k = name, 2
            while name.lower() in seen:
                name = f"{base}__{k}"
                k += 1
            seen.add(name.lower())
            out.append(F.coalesce(F.col(c).cast("string") == F.lit(lv), F.lit(False)).alias(name))
            names.append(name)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in cols], *out), names
