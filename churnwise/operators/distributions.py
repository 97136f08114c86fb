"""Distribution summaries: histograms, box-plot statistics, kernel densities, 2-D bins.

Plots draw these tables; the statistics are computed here as Spark jobs.

* Per-class ranges, moments and quantiles are small tables broadcast back to the rows.
* Kernel densities first collapse rows to (class, value, count), which is exact, so
  their cost grows with the number of distinct values times grid points, not rows.
* ``binned_density`` goes further for very large tables: values are linearly binned
  onto a grid whose spacing is chosen from the class's own statistics so that the
  density error stays under a stated fraction of the peak density; its cost is then
  bounded by the bin count, whatever the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.quantiles import exact_quantiles

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of x among ``bins`` equal-width bins over [lo, hi], last bin closed.

    Edges are e_i = lo + i * ((hi - lo) / bins). The first guess from the scaled
    offset is corrected against the edges themselves, so values on an edge land in
    the bin the edges say (the guess alone can be off by one through rounding).
    """
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("long")
    lower = lo + guess.cast("double") * width
    upper = lo + (guess + 1).cast("double") * width
    return (F.when(x < lower, guess - 1)
             .when((x >= upper) & (guess != bins - 1), guess + 1)
             .otherwise(guess))


def widened_range(lo: Column, hi: Column):
    """A constant range [v, v] becomes [v - 0.5, v + 0.5]."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(df: DataFrame, value: str, by: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram per class over the class's own range, empty bins included.

    Columns: ``by``, bin, lower, upper, customers.
    """
    spark = df.sparkSession
    vals = df.select(by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rng = vals.groupBy(by).agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    lo, hi = widened_range(F.col("_lo0"), F.col("_hi0"))
    rng = rng.select(by, lo.alias("_lo"), hi.alias("_hi"))
    binned = (vals.join(F.broadcast(rng), by)
                  .select(by, equal_width_bin(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("bin")))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = rng.crossJoin(spark.range(bins).withColumnRenamed("id", "bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counts, [by, "bin"], "left")
                .select(by, F.col("bin").cast("bigint").alias("bin"),
                        (F.col("_lo") + F.col("bin").cast("double") * width).alias("lower"),
                        (F.col("_lo") + (F.col("bin") + 1).cast("double") * width).alias("upper"),
                        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")))


def quartiles(df: DataFrame, value: str, by) -> DataFrame:
    """Exact q1, median, q3 (interpolated at (n - 1) * q) and n per group."""
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by=by)
    return (q.groupBy(*by)
             .agg(F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
                  F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
                  F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
                  F.max("n").alias("n")))


def box_fences(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles and the 1.5 x IQR fences per class."""
    q = quartiles(df, value, [by])
    iqr = F.col("q3") - F.col("q1")
    return q.select(by, "n", "q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - 1.5 * iqr).alias("fence_low"), (F.col("q3") + 1.5 * iqr).alias("fence_high"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers (the extreme values inside the fences) and outlier count."""
    vals = df.select(by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    fences = box_fences(vals, "_x", by)
    inside = (F.col("_x") >= F.col("fence_low")) & (F.col("_x") <= F.col("fence_high"))
    agg = (vals.join(F.broadcast(fences.select(by, "fence_low", "fence_high")), by)
               .groupBy(by)
               .agg(F.min(F.when(inside, F.col("_x"))).alias("whisker_low"),
                    F.max(F.when(inside, F.col("_x"))).alias("whisker_high")))
    out_count = (vals.join(F.broadcast(agg), by)
                     .groupBy(by)
                     .agg(F.count_if((F.col("_x") < F.col("whisker_low")) | (F.col("_x") > F.col("whisker_high")))
                          .alias("outliers")))
    return (fences.join(agg, by).join(out_count, by)
                  .select(by, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low",
                          "whisker_high", F.col("outliers").cast("bigint").alias("outliers")))


def box_outliers(df: DataFrame, value: str, by: str, keep) -> DataFrame:
    """Rows whose value lies strictly outside their class's fences (one per copy)."""
    vals = df.where(F.col(value).isNotNull() & F.col(by).isNotNull())
    fences = box_fences(vals.select(by, F.col(value).cast("double").alias("_x")), "_x", by)
    joined = vals.join(F.broadcast(fences.select(by, "fence_low", "fence_high")), by)
    return (joined.where((F.col(value) < F.col("fence_low")) | (F.col(value) > F.col("fence_high")))
                  .select(*keep))


def _kde_grid(stats: DataFrame, by, points: int, cut: float) -> DataFrame:
    """Grid x_k = a + k (b - a) / (points - 1), a = min - cut h, b = max + cut h."""
    spark = stats.sparkSession
    a = F.col("_min") - F.lit(cut) * F.col("_h")
    b = F.col("_max") + F.lit(cut) * F.col("_h")
    ks = spark.range(points).withColumnRenamed("id", "point")
    return (stats.crossJoin(F.broadcast(ks))
                 .select(*by, F.col("point").cast("bigint").alias("point"),
                         (a + F.col("point").cast("double") * (b - a) / F.lit(float(points - 1))).alias("x"),
                         "_h", "_n"))


def kde_stats(vals: DataFrame, by) -> DataFrame:
    """Per group: n, sample std, min, max and Scott bandwidth h = s * n^(-1/5).

    Groups with fewer than two values or zero spread are dropped.
    """
    st = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                               F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    st = st.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    return st.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))


def _kernel_sum(weighted: DataFrame, grid: DataFrame, by) -> DataFrame:
    """density(x) = (1 / (n h)) * sum_v w(v) * phi((x - v) / h) over weighted points."""
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kern = F.col("_w") * F.exp(-0.5 * z * z)
    return (weighted.join(F.broadcast(grid), list(by))
                    .groupBy(*by, "point", "x")
                    .agg(F.sum(kern).alias("_k"), F.first("_h").alias("_h"), F.first("_n").alias("_n"))
                    .select(*by, "point", "x",
                            (F.col("_k") * F.lit(INV_SQRT_2PI) / (F.col("_n") * F.col("_h"))).alias("density")))


def kernel_density(df: DataFrame, value: str, by, points: int = 100, cut: float = 2.0) -> DataFrame:
    """Exact Gaussian kernel density per group on a ``points`` grid (Scott bandwidth).

    Rows are first collapsed to (group, value, count), which changes nothing in the
    sum; each distinct value then meets the group's grid through a broadcast join.
    Columns: *by, point, x, density.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = kde_stats(vals, by)
    grid = _kde_grid(stats, by, points, cut)
    weighted = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).cast("double").alias("_w")) \
                   .withColumnRenamed("_x", "_v")
    return _kernel_sum(weighted, grid, by)


def binned_density(df: DataFrame, value: str, by, points: int = 100, cut: float = 2.0,
                   rel_error: float = 0.001) -> DataFrame:
    """Kernel density from linearly binned values, within ``rel_error`` of the peak.

    Each value splits its weight between the two nearest nodes of a grid with spacing
    d, so a kernel term is replaced by its linear interpolation, off by at most
    d^2/8 * max|phi''| / h^3 = 0.0499 d^2 / h^3. The exact density integrates to at
    least 0.954 over [a, b] = [min - 2h, max + 2h], so its peak is at least
    0.954 / (b - a); d is chosen so the error stays below ``rel_error`` of that.
    The work is bounded by the number of nodes, (b - a) / d, not by the row count.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = kde_stats(vals, by)
    span = (F.col("_max") - F.col("_min")) + F.lit(2.0 * cut) * F.col("_h")
    tail = 2.0 * (1.0 - 0.5 * (1.0 + math.erf(cut / math.sqrt(2.0))))
    peak_floor = F.lit(1.0 - tail) / span
    spacing = F.sqrt(F.lit(rel_error) * peak_floor * F.pow(F.col("_h"), 3) / F.lit(0.0499))
    stats = stats.withColumn("_d", spacing).withColumn("_a", F.col("_min") - F.lit(cut) * F.col("_h"))
    grid = _kde_grid(stats, by, points, cut)
    pos = (F.col("_x") - F.col("_a")) / F.col("_d")
    j = F.floor(pos)
    t = pos - j
    lin = (vals.join(F.broadcast(stats.select(*by, "_a", "_d")), by)
               .select(*by, j.alias("_j"), t.alias("_t"), "_a", "_d"))
    nodes = lin.select(*by, "_a", "_d", F.explode(F.array(
        F.struct(F.col("_j").alias("j"), (1.0 - F.col("_t")).alias("w")),
        F.struct((F.col("_j") + 1).alias("j"), F.col("_t").alias("w")))).alias("_nw"))
    weighted = (nodes.groupBy(*by, "_nw.j")
                     .agg(F.sum("_nw.w").alias("_w"), F.first("_a").alias("_a"), F.first("_d").alias("_d"))
                     .select(*by, "_w", (F.col("_a") + F.col("j").cast("double") * F.col("_d")).alias("_v")))
    return _kernel_sum(weighted, grid, by)


def pair_grid_counts(df: DataFrame, variables, by: str, bins: int = 30) -> DataFrame:
    """2-D bin counts for every ordered pair of ``variables`` per class.

    Each variable gets ``bins`` equal-width bins over its range across all rows.
    Rows are binned once and collapsed to (class, bin of each variable) counts, and
    only that small table is exploded into the variable pairs.
    """
    variables = list(variables)
    rng_aggs = []
    for i, v in enumerate(variables):
        rng_aggs += [F.min(F.col(v).cast("double")).alias(f"_lo0{i}"), F.max(F.col(v).cast("double")).alias(f"_hi0{i}")]
    rng = df.agg(*rng_aggs)
    sel = []
    for i, _ in enumerate(variables):
        lo, hi = widened_range(F.col(f"_lo0{i}"), F.col(f"_hi0{i}"))
        sel += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}")]
    rng = rng.select(*sel)
    binned = df.crossJoin(F.broadcast(rng)).select(by, *[
        equal_width_bin(F.col(v).cast("double"), F.col(f"_lo{i}"), F.col(f"_hi{i}"), bins).alias(f"_b{i}")
        for i, v in enumerate(variables)])
    cells = binned.groupBy(by, *[f"_b{i}" for i in range(len(variables))]).agg(F.count(F.lit(1)).alias("_n"))
    pairs = [F.struct(F.lit(a).alias("x_var"), F.lit(b).alias("y_var"),
                      F.col(f"_b{i}").alias("x_bin"), F.col(f"_b{j}").alias("y_bin"))
             for i, a in enumerate(variables) for j, b in enumerate(variables) if i != j]
    exploded = cells.select(by, "_n", F.explode(F.array(*pairs)).alias("_p"))
    return (exploded.groupBy("_p.x_var", "_p.y_var", by, "_p.x_bin", "_p.y_bin")
                    .agg(F.sum("_n").cast("bigint").alias("customers"))
                    .select("x_var", "y_var", by, F.col("x_bin").cast("bigint"), F.col("y_bin").cast("bigint"),
                            "customers"))
