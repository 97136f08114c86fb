"""Exact and approximate quantiles that scale with the table.

Spark's exact ``percentile`` aggregate keeps a map of every distinct value and merges
all of them in a single task for a global quantile. ``exact_quantiles`` instead:

1. builds a mergeable quantile sketch (``percentile_approx``) per group, in one
   partial/final aggregate whose state is bounded by the sketch accuracy;
2. brackets each target rank between two sketch values whose ranks are guaranteed to
   lie on either side of it, and checks the bracket with one counting pass;
3. ranks only the distinct values inside the bracket (a tiny fraction of the data),
   partitioned by (group, q), and interpolates linearly at position (n - 1) * q.

The answer is exact: if a bracket ever fails its check it is widened and re-checked,
so the sketch only decides how much work the last step does, never the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.literals import literal_frame

SKETCH_ACCURACY = 10000


def _value_frame(df: DataFrame, value: str | Column, by) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    return (df.select(*[F.col(b) for b in by], v.alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v")))


def _join_groups(base: DataFrame, small: DataFrame, by) -> DataFrame:
    """Attach rows of a small per-group table to every data row of the group."""
    small = F.broadcast(small)
    if not by:
        return base.crossJoin(small)
    cond = None
    for b in by:
        c = base[b].eqNullSafe(small["_g_" + b])
        cond = c if cond is None else cond & c
    return base.join(small, cond, "inner")


def _literal_rows(spark, rows, fields) -> DataFrame:
    return literal_frame(spark, rows, fields)


def _in_brackets(joined: DataFrame) -> DataFrame:
    """Per bracket: values below it (``_below``) and in it, and those at the ranks ``_k0`` and ``_k1``.

    One pass over the values: those outside the bracket form a single group with a null
    value, which comes first when the distinct values inside are ranked.
    """
    lo, hi, v = F.col("_lo"), F.col("_hi"), F.col("_v")
    inside = (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))
    key = ["_gid", "_qi", "_k0", "_k1"]
    groups = (joined.groupBy(*key, F.when(inside, v).alias("_value"))
                    .agg(F.count_if(lo.isNotNull() & (v < lo)).alias("_less"), F.count(F.lit(1)).alias("_c")))
    within = F.when(F.col("_value").isNotNull(), F.col("_c")).otherwise(0)
    w = Window.partitionBy(*key).orderBy(F.col("_value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = groups.withColumn("_in", within).withColumn("_end", F.sum(F.col("_less") + F.col("_in")).over(w))

    def at(k: str):
        return F.max(F.when((F.col("_end") - F.col("_in") <= F.col(k)) & (F.col(k) < F.col("_end")), F.col("_value")))

    return ranked.groupBy(*key).agg(F.sum("_less").alias("_below"), F.sum("_in").alias("_inside"),
                                    at("_k0").alias("_v0"), at("_k1").alias("_v1"))


def exact_quantiles(df: DataFrame, value: str | Column, qs, by=(), accuracy: int = SKETCH_ACCURACY,
                    max_groups: int | None = None) -> DataFrame:
    """Exact quantiles, linearly interpolated at 0-based position (n - 1) * q.

    Returns columns ``*by, q, value, n`` with one row per group that has at least one
    non-null value and each q. ``by`` must have few distinct keys (they are checked
    against ``max_groups``); the data itself is never brought to the driver, only
    the sketch bounds and the picked values (a few numbers per group and q).
    Two jobs: the sketch, then one pass that counts each bracket and ranks the
    values inside it.
    """
    by = list(by)
    qs = [float(q) for q in qs]
    spark = df.sparkSession
    base = _value_frame(df, value, by)
    key_types = [f.dataType.simpleString() for f in df.select(*by).schema.fields] if by else []
    eps = 3.0 / accuracy
    probs = []
    for q in qs:
        probs += [max(0.0, q - eps), min(1.0, q + eps)]
    sketch = (base.groupBy(*by)
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx("_v", probs, accuracy).alias("b"))
                  .collect())
    if max_groups is not None and len(sketch) > max_groups:
        raise ValueError(f"more than {max_groups} groups for quantiles by {by}")

    bounds = []
    for gid, row in enumerate(sketch):
        n = int(row["n"])
        for qi, q in enumerate(qs):
            pos = (n - 1) * q
            k0 = int(math.floor(pos))
            k1 = min(k0 + 1, n - 1)
            lo = None if q - eps <= 0.0 else float(row["b"][2 * qi])
            hi = None if q + eps >= 1.0 else float(row["b"][2 * qi + 1])
            bounds.append([gid, qi, q, n, k0, k1, pos - k0, lo, hi] + [row[b] for b in by])
    fields = ([("_gid", "bigint"), ("_qi", "bigint"), ("q", "double"), ("n", "bigint"), ("_k0", "bigint"),
               ("_k1", "bigint"), ("_frac", "double"), ("_lo", "double"), ("_hi", "double")]
              + [("_g_" + b, t) for b, t in zip(by, key_types)])
    if not bounds:
        return (spark.range(0).select(*[F.lit(None).cast(t).alias(b) for b, t in zip(by, key_types)],
                                      F.lit(None).cast("double").alias("q"),
                                      F.lit(None).cast("double").alias("value"),
                                      F.lit(None).cast("bigint").alias("n")))

    while True:
        bdf = _literal_rows(spark, bounds, fields)
        joined = _join_groups(base, bdf.select("_gid", "_qi", "_k0", "_k1", "_lo", "_hi", *["_g_" + b for b in by]), by)
        result = {(r["_gid"], r["_qi"]): r for r in _in_brackets(joined).collect()}
        changed = False
        for b in bounds:
            r = result.get((b[0], b[1]))
            below, ins = (r["_below"], r["_inside"]) if r is not None else (0, 0)
            if below > b[4]:
                b[7] = None
                changed = True
            if below + ins <= b[5]:
                b[8] = None
                changed = True
        # A bracket widened on both sides holds its whole group, so this ends.
        if not changed:
            break

    rows = []
    for b in bounds:
        r = result[(b[0], b[1])]
        v0, v1, frac = r["_v0"], r["_v1"], b[6]
        val = v0 if frac == 0 else v0 + (v1 - v0) * frac
        rows.append(b[9:] + [b[2], val, b[3]])
    out_fields = [(b, t) for b, t in zip(by, key_types)] + [("q", "double"), ("value", "double"), ("n", "bigint")]
    return _literal_rows(spark, rows, out_fields)


def exact_quantile_scalars(df: DataFrame, value: str | Column, qs) -> list:
    """The exact quantiles of a whole column as Python floats (None when it has no values).

    Thresholds and fill values are single numbers: returned to the driver, they go
    back into plans as literals rather than as joined one-row tables.
    """
    rows = {r["q"]: r["value"] for r in exact_quantiles(df, value, qs).collect()}
    return [rows.get(float(q)) for q in qs]


def grouped_quantile_scalars(df: DataFrame, value: str | Column, q: float, by: str) -> dict:
    """{group: exact q-quantile} for a low-cardinality grouping column."""
    return {r[by]: r["value"] for r in exact_quantiles(df, value, [q], by=[by]).collect()}


def approx_quantiles(df: DataFrame, value: str | Column, qs, by=(), rank_error: float = 0.001) -> DataFrame:
    """Quantiles from a mergeable sketch whose rank error is at most ``rank_error`` * n.

    Each returned value is one of the data's values. The sketch's state is bounded by
    its accuracy, so partial aggregation keeps the shuffle tiny at any table size.
    """
    by = list(by)
    qs = [float(q) for q in qs]
    accuracy = int(math.ceil(2.0 / rank_error))
    base = _value_frame(df, value, by)
    agg = base.groupBy(*by).agg(F.percentile_approx("_v", qs, accuracy).alias("_a"),
                                F.count(F.lit(1)).alias("n"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return (agg.select(*by, "n", F.posexplode("_a").alias("_i", "value"))
               .select(*by, F.element_at(qarr, F.col("_i") + 1).alias("q"), "value", "n"))
