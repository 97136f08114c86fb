"""Running ranks and running sums that do not funnel a group through one task.

A window ``partitionBy(g).orderBy(x)`` puts every row of group ``g`` in one task, so a
group holding a third of the table becomes the whole job. ``running_totals`` splits
each group further into ordered buckets (a bucket expression that is monotone in the
sort order, e.g. leading bits of a hash or a score range):

1. totals per (group, bucket) -- a partial/final aggregate, tiny output;
2. prefix offsets per bucket -- a window over that small table;
3. row numbers and running sums within (group, bucket), plus the bucket's offset.

The result equals the single-window answer exactly, for any bucket function that is
monotone in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def running_totals(df: DataFrame, groups, order, bucket: Column, sums=(), rank_col: str = "_rank",
                   prefix: str = "cum_") -> DataFrame:
    """Add a 1-based running row number ``rank_col`` and inclusive running sums.

    ``order`` is a list of sort Columns, ``bucket`` an integer Column non-decreasing in
    that order within each group, ``sums`` names of numeric columns to accumulate as
    ``<prefix><name>``.
    """
    groups = list(groups)
    sums = list(sums)
    data = df.withColumn("_bkt", bucket.cast("long"))
    totals = data.groupBy(*groups, "_bkt").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias("_bs_" + c) for c in sums])
    before = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bkt",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum("_bs_" + c).over(before), F.lit(0)).alias("_off_" + c) for c in sums])
    within = Window.partitionBy(*groups, "_bkt").orderBy(*order)
    running = Window.partitionBy(*groups, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = data.select(
        "*", F.row_number().over(within).alias("_rn"),
        *[F.sum(c).over(running).alias("_run_" + c) for c in sums])
    joined = ranked.join(offsets, [*groups, "_bkt"], "inner")
    out = joined.withColumn(rank_col, (F.col("_off_n") + F.col("_rn")).cast("long"))
    for c in sums:
        out = out.withColumn(prefix + c, F.col("_off_" + c) + F.col("_run_" + c))
    drop = ["_bkt", "_rn", "_off_n"] + [f"_off_{c}" for c in sums] + [f"_run_{c}" for c in sums]
    return out.drop(*drop)


def unit_interval_bucket(score: Column, buckets: int = DEFAULT_BUCKETS, descending: bool = False) -> Column:
    """Bucket of a value in [0, 1] (clipped), monotone in ascending or descending order."""
    b = F.least(F.greatest(F.floor(score * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1))
    return (F.lit(buckets - 1) - b) if descending else b


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """Leading bits of a 64-bit hash, monotone in the signed order of the hash."""
    return F.shiftright(h, 64 - bits) + F.lit(1 << (bits - 1))
